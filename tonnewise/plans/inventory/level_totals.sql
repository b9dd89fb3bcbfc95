-- Stored yearly totals at the three levels.
SELECT level, region, municipality,
       CASE level WHEN 'municipal' THEN municipality WHEN 'regional' THEN region ELSE 'Sverige' END AS name,
       CASE level WHEN 'national' THEN 'Sweden' END AS english_name, year, tonnes
FROM current_cells
WHERE sector = 'Alla' AND subsector = 'Alla' AND level IS NOT NULL
