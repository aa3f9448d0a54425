-- race_avg_variation
SELECT series, season, race_name, constructor, avg_variation,
       CAST(row_number() OVER (PARTITION BY series, season, race_name
                               ORDER BY avg_variation DESC NULLS LAST, constructor ASC) AS INTEGER) AS rank
FROM (SELECT series, season, race_name, constructor, avg(price_change_pct) AS avg_variation
      FROM mart GROUP BY series, season, race_name, constructor)
