-- finish_effect: price change per finishing place within the same race, with a standard error clustered by ticker
SELECT s.series, s.n_rows, s.n_races, s.n_tickers, s.effect,
       CASE WHEN s.n_tickers >= 2 AND s.xx > 0 THEN sqrt(c.uu) / s.xx END AS std_error
FROM (
    SELECT series, count(*) AS n_rows, count(DISTINCT (season, round)) AS n_races, count(DISTINCT ticker) AS n_tickers,
           sum(x * x) AS xx, CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END AS effect
    FROM (
        SELECT *,
               CASE WHEN min(best_position) OVER race = max(best_position) OVER race THEN 0
                    ELSE best_position - avg(best_position) OVER race END AS x,
               price_change_pct - avg(price_change_pct) OVER race AS y
        FROM mart WHERE price_change_pct IS NOT NULL
        WINDOW race AS (PARTITION BY series, season, round))
    GROUP BY series) s
LEFT JOIN (
    SELECT series, sum(u * u) AS uu
    FROM (
        SELECT o.series, o.ticker, sum(o.x * (o.y - e.effect * o.x)) AS u
        FROM (
            SELECT series, ticker,
                   best_position - avg(best_position) OVER race AS x,
                   price_change_pct - avg(price_change_pct) OVER race AS y
            FROM mart WHERE price_change_pct IS NOT NULL
            WINDOW race AS (PARTITION BY series, season, round)) o
        JOIN (
            SELECT series, sum(x * y) / nullif(sum(x * x), 0) AS effect
            FROM (
                SELECT series,
                       best_position - avg(best_position) OVER race AS x,
                       price_change_pct - avg(price_change_pct) OVER race AS y
                FROM mart WHERE price_change_pct IS NOT NULL
                WINDOW race AS (PARTITION BY series, season, round))
            GROUP BY series) e ON e.series = o.series
        GROUP BY o.series, o.ticker)
    GROUP BY series) c ON c.series = s.series
