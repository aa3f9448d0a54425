-- result_impact_correlation
SELECT series, season, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(best_position) = 0 OR var_pop(price_change_pct) = 0 THEN NULL
            ELSE corr(best_position, price_change_pct) END AS corr
FROM mart WHERE price_change_pct IS NOT NULL
GROUP BY series, season
