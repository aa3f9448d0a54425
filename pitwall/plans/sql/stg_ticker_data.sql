-- stg_ticker_data
SELECT * FROM staged_ticker
