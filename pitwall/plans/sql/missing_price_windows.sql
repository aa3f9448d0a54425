-- missing_price_windows
SELECT DISTINCT q.ticker, t.constructor_name AS constructor,
       strftime(w.start_date, '%Y-%m-%d') AS start_date, strftime(w.end_date, '%Y-%m-%d') AS end_date
FROM requests q
JOIN windows w ON w.race_date = q.race_date
JOIN team_names t ON t.constructor_id = q.constructor
WHERE NOT EXISTS (
    SELECT 1 FROM deduped b
    WHERE b.ticker = q.ticker AND b.trading_date >= w.start_date AND b.trading_date < w.end_date)
