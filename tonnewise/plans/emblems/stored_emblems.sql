-- The first stored address of each level and name.
SELECT DISTINCT ON (list_name, place) replace(list_name, 'emblem_', '') AS level, place AS name, nullif(cell, '') AS url
FROM territory_lists WHERE list_name IN ('emblem_municipal', 'emblem_regional') AND place IS NOT NULL ORDER BY row_id
