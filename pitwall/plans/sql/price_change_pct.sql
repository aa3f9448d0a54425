-- price_change_pct
SELECT series, season, round, constructor, ticker, before_close, after_close, price_change_pct FROM changes
