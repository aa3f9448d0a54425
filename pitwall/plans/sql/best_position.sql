-- best_position
SELECT series, season, round, constructor, race_name, race_date, best_position FROM best
