-- Totals in every calendar year, on straight lines between the stored ones.
WITH points AS (
    SELECT * FROM level_totals WHERE tonnes IS NOT NULL
), calendar AS (
    SELECT level, region, municipality, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM points GROUP BY level, region, municipality
), filled AS (
    SELECT c.*,
           CASE WHEN a.year = b.year THEN a.tonnes
                ELSE a.tonnes + (b.tonnes - a.tonnes) * (c.year - a.year) / (b.year - a.year) END AS tonnes,
           a.year = b.year AS observed
    FROM calendar c
    ASOF JOIN points a ON a.region = c.region AND a.municipality = c.municipality AND c.year >= a.year
    ASOF JOIN points b ON b.region = c.region AND b.municipality = c.municipality AND c.year <= b.year
)
SELECT *, sum(tonnes) OVER (PARTITION BY region, municipality ORDER BY year) AS cumulative_tonnes FROM filled
