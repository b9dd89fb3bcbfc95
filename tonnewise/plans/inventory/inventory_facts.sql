-- One row per series and year.
SELECT * EXCLUDE (row_id, level) FROM current_cells
