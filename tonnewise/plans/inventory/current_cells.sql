-- The cells of the newest row of every series.
SELECT row_id, level, sector, subsector, region, municipality, year, tonnes, edition
FROM current_series JOIN inventory_cells USING (row_id)
