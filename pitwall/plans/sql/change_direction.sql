-- change_direction
SELECT series, season, round, constructor, ticker, price_change_pct,
       CASE WHEN price_change_pct > 0 THEN 'green' ELSE 'red' END AS direction
FROM mart
