-- trading_date
SELECT ticker, ts, tz, trading_date FROM bars
