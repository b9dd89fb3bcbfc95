-- The verdict and net-zero date of every complete subtotal row.
WITH sums AS (
    SELECT row_id, slope, arg_min(trend_tonnes, year) AS baseline,
           sum(trend_tonnes ORDER BY year) AS trend_total, sum(budget_tonnes ORDER BY year) AS budget_total,
           CASE WHEN slope < 0 THEN 2024 - v2024 / slope END AS t
    FROM row_paths WHERE year >= 2026 GROUP BY row_id, slope, v2024
)
SELECT * EXCLUDE (t), trend_total <= budget_total AS meets_budget,
       CASE WHEN floor(t) BETWEEN 1 AND 9999
            THEN make_date(floor(t)::INT, 1, 1) + floor(365 * (t - floor(t)))::INT END AS net_zero_date
FROM sums
