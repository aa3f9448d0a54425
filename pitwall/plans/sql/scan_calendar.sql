-- scan_calendar
SELECT series, season, round, race_name, race_date FROM calendar
