-- payload_quarantine
SELECT response_id, series, endpoint, season, round, fetched_at, status, reason FROM payload_checks WHERE reason IS NOT NULL
