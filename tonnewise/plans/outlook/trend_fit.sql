-- The robust slope of every series, with gaps allowed.
WITH points AS (
    SELECT row_id AS id, year AS x, tonnes AS y FROM current_cells WHERE year >= 2015 AND tonnes IS NOT NULL
)
SELECT sector, subsector, region, municipality, count(x)::INT AS points, slope_lo, slope_hi, slope,
       max(x) AS anchor_year, arg_max(y, x) AS anchor_tonnes
FROM current_series LEFT JOIN points ON id = row_id LEFT JOIN $median_slopes{points} USING (id)
GROUP BY ALL
