-- rank_after
SELECT series, season, round, constructor, ticker, trading_date, close, CAST(rn AS INTEGER) AS rn FROM after_ranked
