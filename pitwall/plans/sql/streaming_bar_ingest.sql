-- streaming_bar_ingest: the daily bar table equals the de-duplicated bars
SELECT ticker, trading_date, open, high, low, close, volume, fetched_at FROM deduped
