-- Every municipality and region with the term it is searched by.
SELECT 'municipal' AS level, municipality AS name, code, region, clean_name AS term
FROM registered_municipalities JOIN clean_names ON raw_name = municipality
UNION SELECT 'regional', region, NULL, region, region FROM code_hierarchy WHERE region IS NOT NULL
