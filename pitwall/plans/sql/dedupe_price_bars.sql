-- dedupe_price_bars
SELECT ticker, trading_date, open, high, low, close, volume, fetched_at FROM deduped
