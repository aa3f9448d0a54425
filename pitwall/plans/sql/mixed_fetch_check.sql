-- mixed_fetch_check: mart rows whose closes came in different responses, with the change inside one response
, versions AS (
    SELECT ticker, trading_date, date_trunc('second', fetched_at) AS response, close
    FROM bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trading_date, date_trunc('second', fetched_at)
        ORDER BY fetched_at DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
mixed AS (
    SELECT m.series, m.season, m.round, m.constructor, m.ticker,
           bf.trading_date AS before_date, af.trading_date AS after_date, m.price_change_pct
    FROM mart m
    JOIN before_ranked bf
      ON bf.rn = 1 AND bf.series = m.series AND bf.season = m.season AND bf.round = m.round
     AND bf.constructor = m.constructor AND bf.ticker = m.ticker
    JOIN after_ranked af
      ON af.rn = 1 AND af.series = m.series AND af.season = m.season AND af.round = m.round
     AND af.constructor = m.constructor AND af.ticker = m.ticker
    JOIN deduped d0 ON d0.ticker = m.ticker AND d0.trading_date = bf.trading_date
    JOIN deduped d1 ON d1.ticker = m.ticker AND d1.trading_date = af.trading_date
    WHERE date_trunc('second', d0.fetched_at) <> date_trunc('second', d1.fetched_at)
)
SELECT x.*,
       CASE WHEN v.first <> 0 THEN (v.last - v.first) / v.first * 100 END AS single_fetch_pct
FROM mixed x
LEFT JOIN (
    SELECT a.ticker, a.trading_date AS d0, b.trading_date AS d1, a.close AS first, b.close AS last
    FROM versions a JOIN versions b ON b.ticker = a.ticker AND b.response = a.response AND b.trading_date > a.trading_date
    WHERE b.trading_date - a.trading_date < 20
    QUALIFY row_number() OVER (PARTITION BY a.ticker, a.trading_date, b.trading_date ORDER BY a.response DESC) = 1) v
  ON v.ticker = x.ticker AND v.d0 = x.before_date AND v.d1 = x.after_date
