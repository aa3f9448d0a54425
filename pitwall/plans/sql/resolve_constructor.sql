-- resolve_constructor
SELECT r.constructor, t.constructor_name
FROM (SELECT DISTINCT constructor FROM raw_results) r
LEFT JOIN team_names t ON t.constructor_id = r.constructor
