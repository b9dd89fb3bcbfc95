-- Values far from their series' robust line.
SELECT sector, subsector, region, municipality, year, tonnes,
       median(tonnes - slope * (year - 2024)) OVER (PARTITION BY row_id) + slope * (year - 2024) AS fitted,
       tonnes - fitted AS residual, year = 2024 AS is_anchor
FROM current_cells JOIN row_slopes USING (row_id)
WHERE year >= 2015
QUALIFY abs(residual) > 1 + 0.25 * median(abs(tonnes)) OVER (PARTITION BY row_id)
