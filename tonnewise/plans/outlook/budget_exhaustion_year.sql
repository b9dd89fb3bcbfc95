-- When each territory has spent its budget.
SELECT level, name, budget_total, arg_max(trend_cumulative, year) AS trend_total,
       min(year) FILTER (trend_cumulative > budget_total) AS exhausted_year,
       greatest(0, trend_total - budget_total) AS overshoot_tonnes,
       100 * max(trend_cumulative) FILTER (year = 2030) / nullif(budget_total, 0) AS spent_by_2030_percent
FROM (SELECT *, max(budget_cumulative) OVER (PARTITION BY level, name) AS budget_total FROM budget_path)
GROUP BY level, name, budget_total
