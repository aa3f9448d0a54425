-- list_constructors
SELECT DISTINCT constructor FROM mart ORDER BY constructor
