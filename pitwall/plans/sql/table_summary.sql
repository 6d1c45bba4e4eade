-- Row count, and Spark's type name and non-missing count for each landed lap column.
WITH a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE "row_order" IS NOT NULL) AS v0,
    any_value(typeof("row_order")) AS t0,
    count(*) FILTER (WHERE "Time" IS NOT NULL) AS v1,
    any_value(typeof("Time")) AS t1,
    count(*) FILTER (WHERE "Driver" IS NOT NULL) AS v2,
    any_value(typeof("Driver")) AS t2,
    count(*) FILTER (WHERE "DriverNumber" IS NOT NULL) AS v3,
    any_value(typeof("DriverNumber")) AS t3,
    count(*) FILTER (WHERE "LapTime" IS NOT NULL) AS v4,
    any_value(typeof("LapTime")) AS t4,
    count(*) FILTER (WHERE "LapNumber" IS NOT NULL AND NOT isnan("LapNumber")) AS v5,
    any_value(typeof("LapNumber")) AS t5,
    count(*) FILTER (WHERE "Stint" IS NOT NULL AND NOT isnan("Stint")) AS v6,
    any_value(typeof("Stint")) AS t6,
    count(*) FILTER (WHERE "PitOutTime" IS NOT NULL) AS v7,
    any_value(typeof("PitOutTime")) AS t7,
    count(*) FILTER (WHERE "PitInTime" IS NOT NULL) AS v8,
    any_value(typeof("PitInTime")) AS t8,
    count(*) FILTER (WHERE "Sector1Time" IS NOT NULL) AS v9,
    any_value(typeof("Sector1Time")) AS t9,
    count(*) FILTER (WHERE "Sector2Time" IS NOT NULL) AS v10,
    any_value(typeof("Sector2Time")) AS t10,
    count(*) FILTER (WHERE "Sector3Time" IS NOT NULL) AS v11,
    any_value(typeof("Sector3Time")) AS t11,
    count(*) FILTER (WHERE "Sector1SessionTime" IS NOT NULL) AS v12,
    any_value(typeof("Sector1SessionTime")) AS t12,
    count(*) FILTER (WHERE "Sector2SessionTime" IS NOT NULL) AS v13,
    any_value(typeof("Sector2SessionTime")) AS t13,
    count(*) FILTER (WHERE "Sector3SessionTime" IS NOT NULL) AS v14,
    any_value(typeof("Sector3SessionTime")) AS t14,
    count(*) FILTER (WHERE "SpeedI1" IS NOT NULL AND NOT isnan("SpeedI1")) AS v15,
    any_value(typeof("SpeedI1")) AS t15,
    count(*) FILTER (WHERE "SpeedI2" IS NOT NULL AND NOT isnan("SpeedI2")) AS v16,
    any_value(typeof("SpeedI2")) AS t16,
    count(*) FILTER (WHERE "SpeedFL" IS NOT NULL AND NOT isnan("SpeedFL")) AS v17,
    any_value(typeof("SpeedFL")) AS t17,
    count(*) FILTER (WHERE "SpeedST" IS NOT NULL AND NOT isnan("SpeedST")) AS v18,
    any_value(typeof("SpeedST")) AS t18,
    count(*) FILTER (WHERE "IsPersonalBest" IS NOT NULL) AS v19,
    any_value(typeof("IsPersonalBest")) AS t19,
    count(*) FILTER (WHERE "Compound" IS NOT NULL) AS v20,
    any_value(typeof("Compound")) AS t20,
    count(*) FILTER (WHERE "TyreLife" IS NOT NULL AND NOT isnan("TyreLife")) AS v21,
    any_value(typeof("TyreLife")) AS t21,
    count(*) FILTER (WHERE "FreshTyre" IS NOT NULL) AS v22,
    any_value(typeof("FreshTyre")) AS t22,
    count(*) FILTER (WHERE "Team" IS NOT NULL) AS v23,
    any_value(typeof("Team")) AS t23,
    count(*) FILTER (WHERE "LapStartTime" IS NOT NULL) AS v24,
    any_value(typeof("LapStartTime")) AS t24,
    count(*) FILTER (WHERE "LapStartDate" IS NOT NULL) AS v25,
    any_value(typeof("LapStartDate")) AS t25,
    count(*) FILTER (WHERE "TrackStatus" IS NOT NULL) AS v26,
    any_value(typeof("TrackStatus")) AS t26,
    count(*) FILTER (WHERE "Position" IS NOT NULL AND NOT isnan("Position")) AS v27,
    any_value(typeof("Position")) AS t27,
    count(*) FILTER (WHERE "Deleted" IS NOT NULL) AS v28,
    any_value(typeof("Deleted")) AS t28,
    count(*) FILTER (WHERE "DeletedReason" IS NOT NULL) AS v29,
    any_value(typeof("DeletedReason")) AS t29,
    count(*) FILTER (WHERE "FastF1Generated" IS NOT NULL) AS v30,
    any_value(typeof("FastF1Generated")) AS t30,
    count(*) FILTER (WHERE "IsAccurate" IS NOT NULL) AS v31,
    any_value(typeof("IsAccurate")) AS t31,
    count(*) FILTER (WHERE "series" IS NOT NULL) AS v32,
    any_value(typeof("series")) AS t32,
    count(*) FILTER (WHERE "season" IS NOT NULL) AS v33,
    any_value(typeof("season")) AS t33,
    count(*) FILTER (WHERE "round_number" IS NOT NULL) AS v34,
    any_value(typeof("round_number")) AS t34,
    count(*) FILTER (WHERE "event_name" IS NOT NULL) AS v35,
    any_value(typeof("event_name")) AS t35,
    count(*) FILTER (WHERE "session_type" IS NOT NULL) AS v36,
    any_value(typeof("session_type")) AS t36,
    count(*) FILTER (WHERE "ingested_at_utc" IS NOT NULL) AS v37,
    any_value(typeof("ingested_at_utc")) AS t37,
    count(*) FILTER (WHERE "source" IS NOT NULL) AS v38,
    any_value(typeof("source")) AS t38
  FROM lap_feed
)
SELECT CAST(e.position AS BIGINT) AS position, e.column_name,
  CASE e.t WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(e.t) END AS data_type,
  e.non_null, n AS rows
FROM (
  SELECT n, unnest([
    {'position': 1, 'column_name': 'row_order', 'non_null': v0, 't': t0},
    {'position': 2, 'column_name': 'Time', 'non_null': v1, 't': t1},
    {'position': 3, 'column_name': 'Driver', 'non_null': v2, 't': t2},
    {'position': 4, 'column_name': 'DriverNumber', 'non_null': v3, 't': t3},
    {'position': 5, 'column_name': 'LapTime', 'non_null': v4, 't': t4},
    {'position': 6, 'column_name': 'LapNumber', 'non_null': v5, 't': t5},
    {'position': 7, 'column_name': 'Stint', 'non_null': v6, 't': t6},
    {'position': 8, 'column_name': 'PitOutTime', 'non_null': v7, 't': t7},
    {'position': 9, 'column_name': 'PitInTime', 'non_null': v8, 't': t8},
    {'position': 10, 'column_name': 'Sector1Time', 'non_null': v9, 't': t9},
    {'position': 11, 'column_name': 'Sector2Time', 'non_null': v10, 't': t10},
    {'position': 12, 'column_name': 'Sector3Time', 'non_null': v11, 't': t11},
    {'position': 13, 'column_name': 'Sector1SessionTime', 'non_null': v12, 't': t12},
    {'position': 14, 'column_name': 'Sector2SessionTime', 'non_null': v13, 't': t13},
    {'position': 15, 'column_name': 'Sector3SessionTime', 'non_null': v14, 't': t14},
    {'position': 16, 'column_name': 'SpeedI1', 'non_null': v15, 't': t15},
    {'position': 17, 'column_name': 'SpeedI2', 'non_null': v16, 't': t16},
    {'position': 18, 'column_name': 'SpeedFL', 'non_null': v17, 't': t17},
    {'position': 19, 'column_name': 'SpeedST', 'non_null': v18, 't': t18},
    {'position': 20, 'column_name': 'IsPersonalBest', 'non_null': v19, 't': t19},
    {'position': 21, 'column_name': 'Compound', 'non_null': v20, 't': t20},
    {'position': 22, 'column_name': 'TyreLife', 'non_null': v21, 't': t21},
    {'position': 23, 'column_name': 'FreshTyre', 'non_null': v22, 't': t22},
    {'position': 24, 'column_name': 'Team', 'non_null': v23, 't': t23},
    {'position': 25, 'column_name': 'LapStartTime', 'non_null': v24, 't': t24},
    {'position': 26, 'column_name': 'LapStartDate', 'non_null': v25, 't': t25},
    {'position': 27, 'column_name': 'TrackStatus', 'non_null': v26, 't': t26},
    {'position': 28, 'column_name': 'Position', 'non_null': v27, 't': t27},
    {'position': 29, 'column_name': 'Deleted', 'non_null': v28, 't': t28},
    {'position': 30, 'column_name': 'DeletedReason', 'non_null': v29, 't': t29},
    {'position': 31, 'column_name': 'FastF1Generated', 'non_null': v30, 't': t30},
    {'position': 32, 'column_name': 'IsAccurate', 'non_null': v31, 't': t31},
    {'position': 33, 'column_name': 'series', 'non_null': v32, 't': t32},
    {'position': 34, 'column_name': 'season', 'non_null': v33, 't': t33},
    {'position': 35, 'column_name': 'round_number', 'non_null': v34, 't': t34},
    {'position': 36, 'column_name': 'event_name', 'non_null': v35, 't': t35},
    {'position': 37, 'column_name': 'session_type', 'non_null': v36, 't': t36},
    {'position': 38, 'column_name': 'ingested_at_utc', 'non_null': v37, 't': t37},
    {'position': 39, 'column_name': 'source', 'non_null': v38, 't': t38}
  ]) AS e FROM a
)
