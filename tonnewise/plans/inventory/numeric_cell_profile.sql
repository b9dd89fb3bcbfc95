-- Classes of the text cells in every numeric source column.
WITH cells AS (
    SELECT 'emission_cube' AS table_name, column_name, cell FROM emission_cube UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (y1990, y2000, y2005, y2010, y2015, y2020, y2021, y2022, y2023, y2024))
    UNION ALL SELECT 'car_registrations', column_name, cell FROM car_registrations UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (petrol, diesel, electric, plug_in, total_cars))
    UNION ALL SELECT 'bicycle_lanes', column_name, cell FROM bicycle_lanes UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (private_m, municipal_m, state_m))
), classified AS (
    SELECT *, $number{cell} AS plain, $number{replace(cell, ' ', '')} AS spaced,
           CASE WHEN cell IS NULL THEN 'null' WHEN $trim{cell} = '' THEN 'blank'
                WHEN plain IS NOT NULL THEN 'number' WHEN spaced IS NOT NULL THEN 'spaced'
                WHEN cell IN ('-', '–') THEN 'dash' ELSE 'junk' END AS kind
    FROM cells
)
SELECT table_name, column_name,
       count(*) FILTER (kind = 'null') AS null_cells, count(*) FILTER (kind = 'blank') AS blank_cells,
       count(*) FILTER (kind = 'number') AS number_cells, count(*) FILTER (kind = 'spaced') AS spaced_cells,
       count(*) FILTER (kind = 'dash') AS dash_cells, count(*) FILTER (kind = 'junk') AS junk_cells,
       coalesce(sum(plain), 0) AS number_sum, coalesce(sum(spaced), 0) AS lenient_sum
FROM classified GROUP BY table_name, column_name
