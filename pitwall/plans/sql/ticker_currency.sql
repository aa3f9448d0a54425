-- ticker_currency
SELECT DISTINCT ticker, currency FROM staged_ticker
