-- season_avg_variation
SELECT constructor, avg_variation,
       CAST(row_number() OVER (ORDER BY avg_variation DESC NULLS LAST, constructor ASC) AS INTEGER) AS rank
FROM (SELECT constructor, avg(price_change_pct) AS avg_variation FROM mart GROUP BY constructor)
