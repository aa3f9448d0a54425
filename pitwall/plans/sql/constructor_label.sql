-- constructor_label
SELECT r.constructor, coalesce(t.constructor_name, r.constructor) AS label
FROM (SELECT DISTINCT constructor FROM raw_results) r
LEFT JOIN team_names t ON t.constructor_id = r.constructor
