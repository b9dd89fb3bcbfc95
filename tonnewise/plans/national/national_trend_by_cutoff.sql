-- The robust trend of every category from each of its years on.
WITH given AS (
    SELECT * FROM all_national_figures WHERE tonnes IS NOT NULL
), points AS (
    SELECT concat_ws('/', book_id, category, c.year) AS id, p.year AS x, p.tonnes AS y,
           book_id, c.country, category, c.year AS cutoff_year
    FROM given c JOIN given p USING (book_id, category) WHERE p.year >= c.year
), anchors AS (
    SELECT id, book_id, country, category, cutoff_year, max(x) AS anchor_year, arg_max(y, x) AS a, count(*)::INT AS n
    FROM points GROUP BY ALL
)
SELECT book_id, country, category, cutoff_year, anchor_year, n AS points, slope_lo, slope_hi, slope,
       list_sum([greatest(0, a + slope * (year - anchor_year)) FOR year IN generate_series(2026, 2050)]) AS trend_total
FROM anchors JOIN $median_slopes{points} USING (id)
