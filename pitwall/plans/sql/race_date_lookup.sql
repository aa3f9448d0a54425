-- race_date_lookup
SELECT DISTINCT constructor, season, race_name, race_date FROM mart
