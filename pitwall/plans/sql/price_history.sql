-- price_history
SELECT ticker, constructor, race_date, ticker_date, ticker_open, high, low, ticker_close, volume
FROM staged_ticker ORDER BY ticker, constructor, race_date, ticker_date
