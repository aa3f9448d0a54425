-- latest_payloads
SELECT response_id, series, endpoint, season, round, fetched_at, body FROM chosen
