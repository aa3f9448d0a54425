-- ticker_variation
SELECT * FROM mart
