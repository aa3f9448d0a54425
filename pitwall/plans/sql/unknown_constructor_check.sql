-- unknown_constructor_check
SELECT series, season, round, driver, constructor FROM raw_results r
WHERE NOT EXISTS (SELECT 1 FROM team_names t WHERE t.constructor_id = r.constructor)
