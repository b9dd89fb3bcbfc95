-- The regional documents without their year maps.
SELECT region, url AS logoUrl,
       $nearest_integer{trend_total * 100} / 100 AS totalTrend,
       $nearest_integer{budget_total * 100} / 100 AS totalCarbonLaw,
       $nearest_integer{slope * 100} / 100 AS emissionsSlope,
       $nearest_integer{cagr_percent * 100} / 100 AS historicalEmissionChangePercent,
       totalCarbonLaw != 0 AND totalTrend / totalCarbonLaw < 1 AS meetsParis, municipalities,
       $nearest_integer{vehicles_per_point * 100} / 100 AS electricVehiclePerChargePoints,
       $nearest_integer{tonnes_per_capita * 100} / 100 AS totalConsumptionEmission
FROM (SELECT *, 'regional' AS level, region AS name FROM regional_outlook)
LEFT JOIN vehicles_per_charger USING (level, name)
LEFT JOIN first_consumption USING (level, name)
LEFT JOIN emblem_lookup USING (level, name)
