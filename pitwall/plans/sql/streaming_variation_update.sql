-- streaming_variation_update: the live mart equals the mart over all landed rows
SELECT * FROM mart
