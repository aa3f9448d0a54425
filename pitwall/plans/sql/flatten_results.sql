-- flatten_results
SELECT series, season, round, race_name, date, driver, constructor, position FROM raw_results
