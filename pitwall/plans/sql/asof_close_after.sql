-- asof_close_after
SELECT series, season, round, constructor, ticker, trading_date AS after_date, close AS after_close FROM after_ranked WHERE rn = 1
