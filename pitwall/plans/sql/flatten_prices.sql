-- flatten_prices
SELECT ticker, constructor, race_date, date, currency, open, close, high, low, volume FROM raw_ticker
