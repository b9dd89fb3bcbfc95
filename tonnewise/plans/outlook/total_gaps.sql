-- Municipalities and regions whose total is absent or lacks a figure in a fitted year.
SELECT level, name, row_id IS NOT NULL AS has_total,
       string_agg(year, ',' ORDER BY year) FILTER (tonnes IS NULL) AS missing_years,
       max(year) FILTER (tonnes IS NOT NULL) AS last_observed_year
FROM (SELECT *, unnest([2015, 2020, 2021, 2022, 2023, 2024]) AS year FROM territory_totals)
LEFT JOIN inventory_cells USING (row_id, year)
GROUP BY level, name, row_id
HAVING count(tonnes) < count(*)
