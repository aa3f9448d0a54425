-- race_team_pairs
SELECT series, season, round, race_date, constructor FROM pairs
