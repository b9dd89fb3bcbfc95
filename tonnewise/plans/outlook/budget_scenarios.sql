-- Municipalities within budget under twenty scenarios.
WITH scenarios AS (
    SELECT *, unnest([500, 700, 1000, 1172, 1500]) AS rate_bp
    FROM (VALUES (2015, 2045), (2015, 2050), (2020, 2045), (2020, 2050)) s(cutoff_year, end_year)
), points AS (
    SELECT [row_id, cutoff_year] AS id, year AS x, tonnes AS y
    FROM (SELECT row_id, unnest([2015, 2020]) AS cutoff_year FROM territory_totals WHERE level = 'municipal')
    JOIN row_slopes USING (row_id) JOIN inventory_cells USING (row_id) WHERE year >= cutoff_year
), cases AS (
    SELECT s.*,
           list_sum([greatest(0, y + slope * (k - 2024)) FOR k IN generate_series(2026, end_year)]) AS trend,
           list_sum([greatest(0, y + slope * 2) * pow(1 - rate_bp / 10000, k - 2026)
                     FOR k IN generate_series(2026, end_year)]) AS budget
    FROM $median_slopes{points} JOIN points USING (id) JOIN scenarios s ON cutoff_year = id[2] WHERE x = 2024
)
SELECT cutoff_year, end_year, rate_bp, count(trend) AS municipalities,
       count(*) FILTER (trend <= budget) AS within_budget, coalesce(sum(trend), 0) AS trend_sum,
       coalesce(sum(budget), 0) AS budget_sum, sum(greatest(0, trend - budget)) AS overshoot_sum
FROM scenarios LEFT JOIN cases USING (cutoff_year, end_year, rate_bp)
GROUP BY ALL
