-- Yearly allowance and forecast of every territory, with running totals.
SELECT level, name, year, budget_tonnes, trend_tonnes,
       sum(budget_tonnes) OVER so_far AS budget_cumulative, sum(trend_tonnes) OVER so_far AS trend_cumulative
FROM territory_totals JOIN row_paths USING (row_id)
WHERE year >= 2026
WINDOW so_far AS (PARTITION BY level, name ORDER BY year)
