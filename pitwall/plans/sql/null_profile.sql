-- Missing values (null, or NaN in a floating column) per landed lap column.
WITH a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE "row_order" IS NULL) AS m0,
    count(*) FILTER (WHERE "Time" IS NULL) AS m1,
    count(*) FILTER (WHERE "Driver" IS NULL) AS m2,
    count(*) FILTER (WHERE "DriverNumber" IS NULL) AS m3,
    count(*) FILTER (WHERE "LapTime" IS NULL) AS m4,
    count(*) FILTER (WHERE "LapNumber" IS NULL OR isnan("LapNumber")) AS m5,
    count(*) FILTER (WHERE "Stint" IS NULL OR isnan("Stint")) AS m6,
    count(*) FILTER (WHERE "PitOutTime" IS NULL) AS m7,
    count(*) FILTER (WHERE "PitInTime" IS NULL) AS m8,
    count(*) FILTER (WHERE "Sector1Time" IS NULL) AS m9,
    count(*) FILTER (WHERE "Sector2Time" IS NULL) AS m10,
    count(*) FILTER (WHERE "Sector3Time" IS NULL) AS m11,
    count(*) FILTER (WHERE "Sector1SessionTime" IS NULL) AS m12,
    count(*) FILTER (WHERE "Sector2SessionTime" IS NULL) AS m13,
    count(*) FILTER (WHERE "Sector3SessionTime" IS NULL) AS m14,
    count(*) FILTER (WHERE "SpeedI1" IS NULL OR isnan("SpeedI1")) AS m15,
    count(*) FILTER (WHERE "SpeedI2" IS NULL OR isnan("SpeedI2")) AS m16,
    count(*) FILTER (WHERE "SpeedFL" IS NULL OR isnan("SpeedFL")) AS m17,
    count(*) FILTER (WHERE "SpeedST" IS NULL OR isnan("SpeedST")) AS m18,
    count(*) FILTER (WHERE "IsPersonalBest" IS NULL) AS m19,
    count(*) FILTER (WHERE "Compound" IS NULL) AS m20,
    count(*) FILTER (WHERE "TyreLife" IS NULL OR isnan("TyreLife")) AS m21,
    count(*) FILTER (WHERE "FreshTyre" IS NULL) AS m22,
    count(*) FILTER (WHERE "Team" IS NULL) AS m23,
    count(*) FILTER (WHERE "LapStartTime" IS NULL) AS m24,
    count(*) FILTER (WHERE "LapStartDate" IS NULL) AS m25,
    count(*) FILTER (WHERE "TrackStatus" IS NULL) AS m26,
    count(*) FILTER (WHERE "Position" IS NULL OR isnan("Position")) AS m27,
    count(*) FILTER (WHERE "Deleted" IS NULL) AS m28,
    count(*) FILTER (WHERE "DeletedReason" IS NULL) AS m29,
    count(*) FILTER (WHERE "FastF1Generated" IS NULL) AS m30,
    count(*) FILTER (WHERE "IsAccurate" IS NULL) AS m31,
    count(*) FILTER (WHERE "series" IS NULL) AS m32,
    count(*) FILTER (WHERE "season" IS NULL) AS m33,
    count(*) FILTER (WHERE "round_number" IS NULL) AS m34,
    count(*) FILTER (WHERE "event_name" IS NULL) AS m35,
    count(*) FILTER (WHERE "session_type" IS NULL) AS m36,
    count(*) FILTER (WHERE "ingested_at_utc" IS NULL) AS m37,
    count(*) FILTER (WHERE "source" IS NULL) AS m38
  FROM lap_feed
)
SELECT e.column_name, e.null_count, n AS rows FROM (
  SELECT n, unnest([
    {'column_name': 'row_order', 'null_count': m0},
    {'column_name': 'Time', 'null_count': m1},
    {'column_name': 'Driver', 'null_count': m2},
    {'column_name': 'DriverNumber', 'null_count': m3},
    {'column_name': 'LapTime', 'null_count': m4},
    {'column_name': 'LapNumber', 'null_count': m5},
    {'column_name': 'Stint', 'null_count': m6},
    {'column_name': 'PitOutTime', 'null_count': m7},
    {'column_name': 'PitInTime', 'null_count': m8},
    {'column_name': 'Sector1Time', 'null_count': m9},
    {'column_name': 'Sector2Time', 'null_count': m10},
    {'column_name': 'Sector3Time', 'null_count': m11},
    {'column_name': 'Sector1SessionTime', 'null_count': m12},
    {'column_name': 'Sector2SessionTime', 'null_count': m13},
    {'column_name': 'Sector3SessionTime', 'null_count': m14},
    {'column_name': 'SpeedI1', 'null_count': m15},
    {'column_name': 'SpeedI2', 'null_count': m16},
    {'column_name': 'SpeedFL', 'null_count': m17},
    {'column_name': 'SpeedST', 'null_count': m18},
    {'column_name': 'IsPersonalBest', 'null_count': m19},
    {'column_name': 'Compound', 'null_count': m20},
    {'column_name': 'TyreLife', 'null_count': m21},
    {'column_name': 'FreshTyre', 'null_count': m22},
    {'column_name': 'Team', 'null_count': m23},
    {'column_name': 'LapStartTime', 'null_count': m24},
    {'column_name': 'LapStartDate', 'null_count': m25},
    {'column_name': 'TrackStatus', 'null_count': m26},
    {'column_name': 'Position', 'null_count': m27},
    {'column_name': 'Deleted', 'null_count': m28},
    {'column_name': 'DeletedReason', 'null_count': m29},
    {'column_name': 'FastF1Generated', 'null_count': m30},
    {'column_name': 'IsAccurate', 'null_count': m31},
    {'column_name': 'series', 'null_count': m32},
    {'column_name': 'season', 'null_count': m33},
    {'column_name': 'round_number', 'null_count': m34},
    {'column_name': 'event_name', 'null_count': m35},
    {'column_name': 'session_type', 'null_count': m36},
    {'column_name': 'ingested_at_utc', 'null_count': m37},
    {'column_name': 'source', 'null_count': m38}
  ]) AS e FROM a
)
