-- duplicate_grain_check
SELECT constructor, season, race_name, ticker, count(*) AS n
FROM mart GROUP BY constructor, season, race_name, ticker HAVING count(*) > 1
