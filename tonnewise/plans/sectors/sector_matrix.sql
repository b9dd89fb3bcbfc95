-- The cells of the wide table of years and sectors.
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT sector) FROM emission_cube WHERE sector != 'Alla')) AS sector
    FROM (SELECT DISTINCT level, region, municipality, year FROM sector_slice)
)
SELECT level, region, municipality, year || '_' || sector AS column_name, tonnes
FROM cells LEFT JOIN sector_slice USING (level, region, municipality, year, sector)
