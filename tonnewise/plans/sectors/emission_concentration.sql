-- Concentration of each sector's emissions among municipalities.
WITH ranked AS (
    SELECT sector, year, tonnes, count(*) OVER (PARTITION BY sector, year) AS n,
           sum(tonnes) OVER (PARTITION BY sector, year) AS total,
           row_number() OVER largest_first AS place, sum(tonnes) OVER largest_first AS reached
    FROM current_cells WHERE level = 'municipal' AND subsector = 'Alla' AND tonnes > 0
    WINDOW largest_first AS (PARTITION BY sector, year ORDER BY tonnes DESC, row_id)
)
SELECT sector, year, n AS emitters, sum(tonnes) AS total_tonnes,
       sum((2 * (n + 1 - place) - n - 1) * tonnes) / (n * total_tonnes) AS gini,
       100 * sum(tonnes) FILTER (place <= ceil(n / 10)) / total_tonnes AS top_tenth_percent,
       min(place) FILTER (reached >= total / 2) AS emitters_for_half
FROM ranked GROUP BY sector, year, n
