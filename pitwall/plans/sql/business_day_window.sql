-- business_day_window
SELECT w.race_date, w.start_date, w.end_date FROM windows w WHERE w.race_date IN (SELECT race_date FROM calendar)
