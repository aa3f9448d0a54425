-- unmatched_sponsor_links
SELECT DISTINCT constructor, sponsor, quote_ticker FROM sponsor_links s
WHERE NOT EXISTS (SELECT 1 FROM team_names t WHERE t.constructor_name = s.constructor)
