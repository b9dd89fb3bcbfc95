-- Changes from each edition to the next.
WITH figures AS (
    SELECT * FROM (
        SELECT DISTINCT ON (sector, region, municipality, edition) * FROM inventory_rows
        WHERE subsector = 'Alla' AND level IS NOT NULL ORDER BY published_at DESC, row_id DESC)
    JOIN inventory_cells USING (row_id) WHERE tonnes IS NOT NULL
), changes AS (
    SELECT n.edition, n.level, sector, year, n.tonnes - o.tonnes AS change
    FROM figures n JOIN figures o USING (sector, region, municipality, year) WHERE o.edition = n.edition - 1
)
SELECT edition, level, sector, year, count(*) AS pairs, count(*) FILTER (change != 0) AS revised,
       sum(change) AS net_change, sum(abs(change)) AS absolute_change, max(abs(change)) AS largest_change
FROM changes GROUP BY ALL
