-- Findings per edition and year over all registered municipalities.
WITH totals AS (
    SELECT DISTINCT ON (municipality, edition) * FROM inventory_rows
    WHERE is_total AND level = 'municipal' AND municipality IN (SELECT municipality FROM registered_municipalities)
    ORDER BY published_at DESC, row_id DESC
)
SELECT edition, year, year <= edition - 2 AS expected,
       (SELECT count(*) FROM registered_municipalities) - count(row_id) AS no_row,
       count(row_id) - count(cell) AS null_cells, count(cell) - count(tonnes) AS junk_cells,
       count(*) FILTER (tonnes <= 0) AS not_positive, count(*) FILTER (tonnes > 0) AS positive,
       CASE WHEN year <= edition - 2 THEN positive = (SELECT count(*) FROM registered_municipalities)
            ELSE count(tonnes) = 0 END AS passed
FROM (SELECT DISTINCT edition, year FROM inventory_rows JOIN inventory_cells USING (row_id))
LEFT JOIN (SELECT * FROM totals JOIN inventory_cells USING (row_id)) USING (edition, year)
GROUP BY edition, year
