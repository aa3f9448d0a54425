-- price_uniqueness_check
SELECT ticker, trading_date, count(*) AS n_rows,
       count(DISTINCT [coalesce(CAST(open AS VARCHAR), 'null'), coalesce(CAST(high AS VARCHAR), 'null'),
                       coalesce(CAST(low AS VARCHAR), 'null'), coalesce(CAST(close AS VARCHAR), 'null'),
                       coalesce(CAST(volume AS VARCHAR), 'null')]) AS n_versions
FROM (SELECT ticker, CAST(timezone(tz, ts) AS DATE) AS trading_date, open, high, low, close, volume FROM price_bars)
GROUP BY ticker, trading_date
HAVING count(*) > 1
