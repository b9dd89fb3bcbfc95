-- The budget verdict of every sector in every territory.
SELECT level, region, municipality, sector, o.* EXCLUDE (row_id)
FROM current_series LEFT JOIN row_outlooks o USING (row_id)
WHERE subsector = 'Alla' AND sector != 'Alla' AND level IS NOT NULL
