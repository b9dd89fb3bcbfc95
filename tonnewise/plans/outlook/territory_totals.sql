-- The total row that each municipality's and region's outlook uses.
SELECT 'municipal' AS level, municipality AS name, row_id
FROM registered_municipalities LEFT JOIN (
    SELECT DISTINCT ON (municipality) municipality, row_id FROM inventory_rows
    WHERE is_total AND level = 'municipal' ORDER BY published_at DESC, row_id DESC) USING (municipality)
UNION ALL SELECT level, region, row_id FROM current_series WHERE is_total AND level = 'regional'
