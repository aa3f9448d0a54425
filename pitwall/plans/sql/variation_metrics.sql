-- variation_metrics
SELECT constructor, season, race_name, ticker, before_close, after_close, price_change_pct, best_position FROM mart
