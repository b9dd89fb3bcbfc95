-- Climate demands in purchasing, scored from 0 to 2.
WITH answers AS (
    SELECT DISTINCT ON (clean_name) clean_name, $number{cell} AS outcome
    FROM territory_lists JOIN clean_names ON raw_name = place WHERE list_name = 'procurement_survey' ORDER BY row_id
)
SELECT row_id, place AS name, nullif(cell, '') AS link, outcome,
       CASE WHEN cell != '' THEN 2 WHEN outcome > 0 THEN 1 ELSE 0 END AS score
FROM territory_lists LEFT JOIN answers ON clean_name = place WHERE list_name = 'procurement_evidence'
