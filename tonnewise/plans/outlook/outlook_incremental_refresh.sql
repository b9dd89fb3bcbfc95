-- The outlook before and after the rows received from July 2026.
WITH early AS (
    SELECT DISTINCT ON (municipality) municipality, row_id FROM inventory_rows
    WHERE is_total AND level = 'municipal' AND epoch_us(received_at) < epoch_us(TIMESTAMP '2026-07-01')
    ORDER BY published_at DESC, row_id DESC
)
SELECT name AS municipality, t.row_id IS DISTINCT FROM e.row_id AS refreshed,
       o.trend_total AS old_trend_total, o.meets_budget AS old_meets_budget,
       n.slope, n.trend_total, n.budget_total, n.meets_budget
FROM territory_totals t LEFT JOIN early e ON e.municipality = name
LEFT JOIN row_outlooks o ON o.row_id = e.row_id LEFT JOIN row_outlooks n ON n.row_id = t.row_id
WHERE level = 'municipal'
