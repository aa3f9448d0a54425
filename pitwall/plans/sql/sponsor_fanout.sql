-- sponsor_fanout
SELECT series, season, round, race_date, constructor, ticker FROM requests
