-- The first consumption row of each level and name.
SELECT DISTINCT ON (level, name) level, name, tonnes_per_capita FROM consumption_per_capita ORDER BY row_id
