-- stg_race_results
SELECT series, season, round, race_name, race_date, driver, constructor, position FROM staged_results
