-- The rounded figures of the sector reports of all levels.
WITH newest AS (
    SELECT DISTINCT ON (level, name, sector) level, sector, row_id,
           CASE level WHEN 'municipal' THEN municipality WHEN 'regional' THEN region ELSE 'Sverige' END AS name
    FROM inventory_rows WHERE subsector = 'Alla' AND sector != 'Alla' ORDER BY published_at DESC, row_id DESC
), figures AS (
    SELECT * FROM newest JOIN inventory_cells USING (row_id)
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT sector) FROM emission_cube WHERE sector != 'Alla')) AS sector
    FROM (SELECT DISTINCT level, name, year FROM figures)
)
SELECT level, name, year, sector, printf('%.2f', tonnes)::DOUBLE AS tonnes
FROM cells LEFT JOIN figures USING (level, name, year, sector)
