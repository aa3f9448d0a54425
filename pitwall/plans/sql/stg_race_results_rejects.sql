-- stg_race_results_rejects: raw result rows staging sets aside, with the first column whose cast failed
SELECT r.series, r.season, r.round, r.race_name, r.date, r.driver, r.constructor, r.position,
       CASE WHEN TRY_CAST(trim(r.season) AS INTEGER) IS NULL THEN 'season'
            WHEN TRY_CAST(trim(r.round) AS INTEGER) IS NULL THEN 'round'
            WHEN TRY_CAST(trim(r.date) AS DATE) IS NULL THEN 'date'
            ELSE 'position' END AS failed_column
FROM raw_results r
WHERE TRY_CAST(trim(r.season) AS INTEGER) IS NULL OR TRY_CAST(trim(r.round) AS INTEGER) IS NULL
   OR TRY_CAST(trim(r.date) AS DATE) IS NULL OR TRY_CAST(trim(r.position) AS INTEGER) IS NULL
