-- abnormal_return: each mart row's change minus the mean change, over the same two trading days,
-- of the other listed tickers quoted in the same currency; peers are paired with each row directly
SELECT m.series, m.season, m.constructor, m.round, m.race_name, m.race_date, m.ticker, m.currency,
       m.before_date, m.after_date, m.price_change_pct,
       count(p.ret) AS n_peers,
       avg(p.ret) * 100 AS benchmark_change_pct,
       m.price_change_pct - avg(p.ret) * 100 AS abnormal_change_pct
FROM (
    SELECT b.series, b.season, b.constructor, b.round, b.race_name, b.race_date, c.ticker, cu.currency,
           bf.trading_date AS before_date, af.trading_date AS after_date, c.price_change_pct
    FROM best b
    JOIN changes c
      ON c.series = b.series AND c.season = b.season AND c.round = b.round AND c.constructor = b.constructor
    JOIN before_ranked bf
      ON bf.rn = 1 AND bf.series = c.series AND bf.season = c.season AND bf.round = c.round
     AND bf.constructor = c.constructor AND bf.ticker = c.ticker
    JOIN after_ranked af
      ON af.rn = 1 AND af.series = c.series AND af.season = c.season AND af.round = c.round
     AND af.constructor = c.constructor AND af.ticker = c.ticker
    LEFT JOIN currencies cu ON cu.ticker = c.ticker) m
LEFT JOIN (
    SELECT cu.currency, d0.ticker, d0.trading_date AS d0, d1.trading_date AS d1,
           (d1.close - d0.close) / d0.close AS ret
    FROM currencies cu
    JOIN deduped d0 ON d0.ticker = cu.ticker
    JOIN deduped d1 ON d1.ticker = cu.ticker
    WHERE cu.currency IS NOT NULL AND d0.close IS NOT NULL AND d0.close <> 0 AND d1.close IS NOT NULL) p
  ON p.currency = m.currency AND p.ticker <> m.ticker AND p.d0 = m.before_date AND p.d1 = m.after_date
GROUP BY m.series, m.season, m.constructor, m.round, m.race_name, m.race_date, m.ticker, m.currency,
         m.before_date, m.after_date, m.price_change_pct
