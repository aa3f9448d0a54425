-- variation_by_finish
SELECT best_position, count(*) AS n_rows, count(price_change_pct) AS n_valued,
       avg(price_change_pct) AS avg_variation
FROM mart GROUP BY best_position
