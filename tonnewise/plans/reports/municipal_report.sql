-- The municipal documents without their year maps.
SELECT name, url AS logoUrl, region,
       $nearest_integer{trend_total * 1000} / 1000 AS totalTrend,
       $nearest_integer{budget_total * 1000} / 1000 AS totalCarbonLaw,
       $nearest_integer{slope * 1000} / 1000 AS emissionsSlope,
       $nearest_integer{cagr_percent * 1000} / 1000 AS historicalEmissionChangePercent,
       net_zero_date AS hitNetZero, change_rate AS electricCarChangePercent,
       plan_link AS climatePlanLink, adopted_year AS climatePlanYear, plan_comment AS climatePlanComment,
       $nearest_integer{metres_per_capita * 1000} / 1000 AS bicycleMetrePerCapita,
       $nearest_integer{tonnes_per_capita * 1000} / 1000 AS totalConsumptionEmission,
       $nearest_integer{vehicles_per_point * 1000} / 1000 AS electricVehiclePerChargePoints,
       score AS procurementScore, link AS procurementLink, parties AS politicalRule, chair_party AS politicalKSO
FROM first_consumption
LEFT JOIN (SELECT DISTINCT ON (name) * FROM ev_change_rate ORDER BY row_id) USING (name)
LEFT JOIN (SELECT DISTINCT ON (name) * FROM bike_lane_per_capita ORDER BY row_id) USING (name)
LEFT JOIN (SELECT DISTINCT ON (name) * FROM procurement_score ORDER BY row_id) USING (name)
LEFT JOIN (SELECT DISTINCT ON (name) * FROM governing_coalition ORDER BY row_id) USING (name)
LEFT JOIN vehicles_per_charger USING (level, name)
LEFT JOIN emblem_lookup USING (level, name)
LEFT JOIN municipal_outlook ON municipality = name
LEFT JOIN climate_plan_attach USING (municipality)
WHERE level = 'municipal'
