-- Nowcast and forecast of every complete total and sector.
SELECT sector, region, municipality, 'approximated' AS kind, year, trend_tonnes AS tonnes
FROM current_series JOIN row_paths USING (row_id) WHERE year <= 2026
UNION ALL
SELECT sector, region, municipality, 'trend', year, trend_tonnes
FROM current_series JOIN row_paths USING (row_id) WHERE year >= 2026
