-- scan_constructors
SELECT series, season, el ->> 'constructorId' AS constructor_id, el ->> 'name' AS name FROM team_list
