-- The entries of every territory's three year maps.
WITH entries AS (
    SELECT level, name, 'emissions' AS series_name, year, tonnes
    FROM (SELECT *, unnest([1990, 2000, 2005, 2010, 2015, 2020, 2021, 2022, 2023, 2024]) AS year FROM territory_totals)
    LEFT JOIN inventory_cells USING (row_id, year)
    UNION ALL SELECT level, name, 'approximatedHistoricalEmission', year, trend_tonnes
    FROM (SELECT *, unnest(generate_series(2024, 2026)) AS year FROM territory_totals)
    LEFT JOIN row_paths USING (row_id, year)
    UNION ALL SELECT level, name, 'trend', year, trend_tonnes
    FROM (SELECT *, unnest(generate_series(2026, 2050)) AS year FROM territory_totals)
    LEFT JOIN row_paths USING (row_id, year)
)
SELECT level, name, series_name, year::INT AS year, $nearest_integer{tonnes * scale} / scale AS tonnes
FROM (SELECT *, CASE level WHEN 'municipal' THEN 1000 ELSE 100 END AS scale FROM entries)
