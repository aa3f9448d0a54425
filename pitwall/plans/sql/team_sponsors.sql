-- team_sponsors
SELECT constructor, constructor_name, ticker FROM sponsors
