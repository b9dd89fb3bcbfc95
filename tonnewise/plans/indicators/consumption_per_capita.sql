-- Consumption emissions in tonnes per inhabitant for registered names.
SELECT row_id, replace(list_name, 'consumption_', '') AS level, place AS name, $number{cell} / 1000 AS tonnes_per_capita
FROM territory_lists
WHERE (list_name = 'consumption_municipal' AND place IN (SELECT municipality FROM code_hierarchy))
   OR (list_name = 'consumption_regional' AND place IN (SELECT region FROM code_hierarchy))
