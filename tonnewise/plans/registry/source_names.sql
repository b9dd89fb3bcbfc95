-- Every row of every indicator source under the name by which it is joined.
SELECT 'ev_shares' AS source_name, place AS name FROM ev_shares
UNION ALL SELECT list_name, place FROM territory_lists
    WHERE list_name IN ('consumption_municipal', 'procurement_evidence')
UNION ALL SELECT 'car_registrations', $trim{place} FROM car_registrations
UNION ALL SELECT 'climate_plans', clean_name FROM climate_plans LEFT JOIN clean_names ON raw_name = place
UNION ALL SELECT list_name, clean_name FROM territory_lists LEFT JOIN clean_names ON raw_name = place
    WHERE list_name = 'procurement_survey'
UNION ALL SELECT 'council_rule', name FROM governing_coalition
UNION ALL SELECT 'bicycle_lanes', name FROM bike_lane_per_capita
UNION ALL SELECT 'population', name FROM population_rows
UNION ALL SELECT 'charger_files', name FROM vehicles_per_charger WHERE level = 'municipal'
