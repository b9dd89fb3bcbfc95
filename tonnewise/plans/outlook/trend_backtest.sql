-- Errors of three methods that predict 2024 from the years before.
WITH points AS (
    SELECT row_id AS id, year AS x, tonnes AS y, level, sector, v2024
    FROM current_cells JOIN row_slopes USING (row_id)
    WHERE year BETWEEN 2015 AND 2023 AND subsector = 'Alla' AND level IS NOT NULL
), methods AS (
    SELECT id, 'lad' AS method, slope FROM $median_slopes{points}
    UNION ALL SELECT id, 'ols', regr_slope(y, x) FROM points GROUP BY id
    UNION ALL SELECT DISTINCT id, 'flat', 0 FROM points
), errors AS (
    SELECT *, greatest(0, y + slope) - v2024 AS miss FROM methods JOIN points USING (id) WHERE x = 2023
)
SELECT level, sector, method, count(*) AS series_count, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       100 * sum(abs(miss)) / nullif(sum(abs(v2024)), 0) AS weighted_error_percent
FROM errors GROUP BY ALL
