-- Validity intervals of every series.
WITH publications AS (
    SELECT DISTINCT ON (sector, subsector, region, municipality, published_at) *
    FROM inventory_rows ORDER BY row_id DESC
), openings AS (
    SELECT * FROM publications
    JOIN (SELECT row_id, list(tonnes ORDER BY year) AS figures FROM inventory_cells GROUP BY row_id) USING (row_id)
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY sector, subsector, region, municipality ORDER BY published_at)
)
SELECT sector, subsector, region, municipality, (row_number() OVER series)::INT AS version_no, row_id, edition,
       published_at AS valid_from, lead(published_at) OVER series AS valid_to
FROM openings
WINDOW series AS (PARTITION BY sector, subsector, region, municipality ORDER BY published_at)
