-- Territorial, consumption and regional emissions per inhabitant.
WITH places AS (
    SELECT r.municipality, r.region, $number{y2024} AS tonnes_2024, inhabitants,
           CASE WHEN inhabitants > 0 THEN tonnes_2024 / inhabitants END AS territorial_per_capita,
           tonnes_per_capita AS consumption_tonnes, tonnes_per_capita - territorial_per_capita AS consumption_gap
    FROM registered_municipalities r JOIN territory_totals t ON t.level = 'municipal' AND name = r.municipality
    LEFT JOIN first_consumption USING (level, name) LEFT JOIN inventory_rows USING (row_id)
    LEFT JOIN (SELECT DISTINCT ON (name) * FROM population_rows ORDER BY row_id) USING (name)
)
SELECT * FROM places LEFT JOIN (
    SELECT region, sum(tonnes_2024) / sum(inhabitants) AS region_per_capita
    FROM places WHERE territorial_per_capita IS NOT NULL GROUP BY region) USING (region)
