-- Driver standings with the zero-based row index.
SELECT series, season, standing_rank - 1 AS "index", DriverNumber, Points, Driver, Team
FROM ({{driver_standings}})
