-- variation_by_round
SELECT * FROM mart ORDER BY round
