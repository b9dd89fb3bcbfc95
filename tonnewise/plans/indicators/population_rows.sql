-- The population sheet without its code prefixes.
SELECT row_id, $number{cell} AS inhabitants,
       CASE WHEN length(place) >= 13 AND $trim{substr(place, 13, 1)} = '' THEN substr(place, 14) ELSE place END AS name
FROM territory_lists WHERE list_name = 'population'
