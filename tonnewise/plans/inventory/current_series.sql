-- The newest row of every series.
SELECT DISTINCT ON (sector, subsector, region, municipality) *
FROM inventory_rows
ORDER BY published_at DESC, row_id DESC
