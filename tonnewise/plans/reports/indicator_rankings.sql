-- League tables of the published indicators.
WITH indicators AS (
    SELECT name, region, historicalEmissionChangePercent, totalConsumptionEmission, electricVehiclePerChargePoints,
           $nearest_integer{electricCarChangePercent * 1000} / 1000 AS electricCarChangePercent,
           bicycleMetrePerCapita, procurementScore::DOUBLE AS procurementScore
    FROM municipal_report
), merits AS (
    SELECT *, CASE WHEN indicator IN ('electricCarChangePercent', 'bicycleMetrePerCapita', 'procurementScore')
                   THEN indicator_value ELSE -indicator_value END AS merit
    FROM indicators UNPIVOT (indicator_value FOR indicator IN (COLUMNS(* EXCLUDE (name, region))))
)
SELECT indicator, name, region, indicator_value,
       rank() OVER (PARTITION BY indicator ORDER BY merit DESC) AS country_rank,
       if(region IS NULL, NULL, rank() OVER (PARTITION BY indicator, region ORDER BY merit DESC)) AS region_rank,
       count(*) OVER (PARTITION BY indicator) AS ranked,
       100 * (rank() OVER (PARTITION BY indicator ORDER BY merit) - 1) / ranked AS better_than_percent
FROM merits
