-- Each session's classification as one compact JSON array in report order.
SELECT series, season, round_number, session_type,
  CAST(to_json(list({'Driver': Driver, 'DriverNumber': DriverNumber, 'LapNumber': LapNumber, 'Team': Team,
                     'Position': Position, 'season': season, 'round_number': round_number,
                     'event_name': event_name, 'session_type': session_type, 'Points': Points,
                     'PersonalBest': PersonalBest // 1000000, 'IsFastestLap': IsFastestLap,
                     'series': series} ORDER BY report_rank)) AS VARCHAR) AS json
FROM ({{round_report}})
GROUP BY ALL
