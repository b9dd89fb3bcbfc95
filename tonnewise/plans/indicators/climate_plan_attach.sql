-- Every municipality with its first climate plan.
SELECT municipality, count(row_id) AS plan_rows, first(plan_link ORDER BY row_id) AS plan_link,
       first(adopted_year ORDER BY row_id) AS adopted_year, first(plan_comment ORDER BY row_id) AS plan_comment
FROM registered_municipalities
LEFT JOIN (SELECT * FROM climate_plans JOIN clean_names ON raw_name = place) ON clean_name = municipality
GROUP BY municipality
