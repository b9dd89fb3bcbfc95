-- Every inventory row once, with its level.
SELECT DISTINCT *, sector = 'Alla' AND subsector = 'Alla' AS is_total,
       CASE WHEN region != 'Alla' AND municipality != 'Alla' THEN 'municipal'
            WHEN region != 'Alla' THEN 'regional'
            WHEN municipality = 'Alla' THEN 'national' END AS level
FROM emission_cube
