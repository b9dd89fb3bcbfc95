-- The floored line of every complete subtotal row from 2024, and its allowance from 2026.
SELECT row_id, slope, v2024, year::INT AS year, greatest(0, v2024 + slope * (year - 2024)) AS trend_tonnes,
       greatest(0, v2024 + slope * 2) * pow(1 - 0.1172::DOUBLE, year - 2026) AS budget_tonnes
FROM (SELECT *, unnest(generate_series(2024, 2050)) AS year FROM row_slopes
      WHERE row_id IN (SELECT row_id FROM inventory_rows WHERE subsector = 'Alla'))
