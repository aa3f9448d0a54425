-- list_races
SELECT constructor, season, race_name,
       CAST(row_number() OVER (PARTITION BY constructor, season ORDER BY first_round, race_name) AS INTEGER) AS ord
FROM (SELECT constructor, season, race_name, min(round) AS first_round FROM mart GROUP BY constructor, season, race_name)
