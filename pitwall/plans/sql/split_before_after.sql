-- split_before_after
SELECT series, season, round, constructor, race_date, ticker, trading_date, close,
       CASE WHEN trading_date < race_date THEN 'before' ELSE 'after' END AS side
FROM window_rows WHERE trading_date <> race_date
