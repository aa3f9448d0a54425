-- event_window_join
SELECT * FROM window_rows
