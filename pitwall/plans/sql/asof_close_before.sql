-- asof_close_before
SELECT series, season, round, constructor, ticker, trading_date AS before_date, close AS before_close FROM before_ranked WHERE rn = 1
