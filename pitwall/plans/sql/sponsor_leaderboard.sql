-- sponsor_leaderboard
SELECT constructor, season, race_name,
       CAST(row_number() OVER (PARTITION BY constructor, season, race_name
                               ORDER BY price_change_pct DESC NULLS LAST, ticker ASC) AS INTEGER) AS rank,
       ticker, before_close, after_close, price_change_pct
FROM mart
