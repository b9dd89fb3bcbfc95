-- One row per municipality name, from its first line.
SELECT DISTINCT ON (municipality) municipality, code, region
FROM code_hierarchy
WHERE municipality IS NOT NULL
ORDER BY row_id
