-- The outlook that each edition gave.
WITH totals AS (
    SELECT DISTINCT ON (municipality, edition) municipality, edition, row_id AS id FROM inventory_rows
    WHERE is_total AND level = 'municipal' ORDER BY published_at DESC, row_id DESC
), points AS (
    SELECT id, year AS x, tonnes AS y FROM totals JOIN inventory_cells ON row_id = id
    WHERE year BETWEEN 2015 AND edition - 2 QUALIFY bool_and(tonnes IS NOT NULL) OVER (PARTITION BY id)
), fits AS (
    SELECT id, slope,
           list_sum([greatest(0, y + slope * (k - x)) FOR k IN generate_series(edition, 2050)]) AS trend_total,
           list_sum([greatest(0, y + slope * (edition - x)) * pow(1 - 0.1172::DOUBLE, k - edition)
                     FOR k IN generate_series(edition, 2050)]) AS budget_total
    FROM $median_slopes{points} JOIN points USING (id) JOIN totals USING (id) QUALIFY x = max(x) OVER (PARTITION BY id)
), verdicts AS (
    SELECT * EXCLUDE (id), trend_total <= budget_total AS meets_budget FROM totals LEFT JOIN fits USING (id)
)
SELECT n.*, n.meets_budget != o.meets_budget AS verdict_changed
FROM verdicts n LEFT JOIN verdicts o ON o.municipality = n.municipality AND o.edition = n.edition - 1
