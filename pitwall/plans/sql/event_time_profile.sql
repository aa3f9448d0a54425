-- event_time_profile: mean return against the last pre-race close, by business-day offset;
-- the offset counts the weekdays between the bar and the race by listing them
SELECT "offset", count(*) AS n_bars, count(ret) AS n_valued, avg(ret) AS avg_return_pct
FROM (
    SELECT
        CASE
            WHEN w.trading_date > w.race_date THEN greatest(1, len(list_filter(
                generate_series(CAST(w.race_date + 1 AS TIMESTAMP), CAST(w.trading_date AS TIMESTAMP), INTERVAL 1 DAY),
                lambda x: isodow(x) <= 5)))
            WHEN w.trading_date < w.race_date THEN -greatest(1, len(list_filter(
                generate_series(CAST(w.trading_date AS TIMESTAMP), CAST(w.race_date - 1 AS TIMESTAMP), INTERVAL 1 DAY),
                lambda x: isodow(x) <= 5)))
            ELSE 0
        END AS "offset",
        (w.close / b.close - 1) * 100 AS ret
    FROM window_rows w
    JOIN before_ranked b
      ON b.rn = 1 AND b.series = w.series AND b.season = w.season AND b.round = w.round
     AND b.constructor = w.constructor AND b.ticker = w.ticker
    WHERE b.close IS NOT NULL AND b.close <> 0)
GROUP BY "offset"
