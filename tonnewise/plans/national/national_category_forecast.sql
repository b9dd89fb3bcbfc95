-- The robust trend of every category to 2050.
WITH points AS (
    SELECT book_id || category AS id, year AS x, tonnes AS y, book_id, country, category
    FROM national_category_series WHERE year >= 2015 AND tonnes IS NOT NULL
), fits AS (
    SELECT * FROM $median_slopes{points} JOIN points USING (id) QUALIFY x = max(x) OVER (PARTITION BY id)
)
SELECT book_id, country, category, x AS anchor_year, slope, year, greatest(0, y + slope * (year - x)) AS tonnes
FROM (SELECT *, unnest(generate_series(2026, 2050))::INT AS year FROM fits)
