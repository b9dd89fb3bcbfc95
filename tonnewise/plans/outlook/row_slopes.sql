-- The robust slope and last value of every inventory row that has all six recent numbers.
WITH points AS (
    SELECT row_id AS id, year AS x, tonnes AS y FROM inventory_cells WHERE year >= 2015
    QUALIFY count(tonnes) OVER (PARTITION BY row_id) = 6
)
SELECT id AS row_id, slope, y AS v2024 FROM $median_slopes{points} JOIN points USING (id) WHERE x = 2024
