-- list_tickers
SELECT DISTINCT constructor, ticker FROM mart
