-- history_date_bounds
SELECT ticker, constructor, race_date, min(ticker_date) AS first_date, max(ticker_date) AS last_date
FROM staged_ticker GROUP BY ticker, constructor, race_date
