-- Trend, budget verdict and members of every region.
WITH members AS (
    SELECT region AS name, string_agg(DISTINCT municipality, '|' ORDER BY municipality) AS municipalities,
           count(DISTINCT municipality) AS n
    FROM inventory_rows WHERE is_total AND level = 'municipal' GROUP BY region
)
SELECT name AS region, o.* EXCLUDE (row_id, net_zero_date), cagr_percent,
       municipalities, coalesce(n, 0) AS municipality_count
FROM territory_totals LEFT JOIN row_outlooks o USING (row_id) LEFT JOIN row_growth_rates USING (row_id)
LEFT JOIN members USING (name)
WHERE level = 'regional'
