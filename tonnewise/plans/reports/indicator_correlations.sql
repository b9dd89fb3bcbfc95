-- Correlations between the published indicators.
WITH indicators AS (
    SELECT unnest(['historicalEmissionChangePercent', 'totalConsumptionEmission', 'electricVehiclePerChargePoints',
                   'electricCarChangePercent', 'bicycleMetrePerCapita', 'procurementScore']) AS indicator
), paired AS (
    SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, a.indicator_value AS x, b.indicator_value AS y
    FROM indicator_rankings a JOIN indicator_rankings b USING (name)
), ranked AS (
    SELECT *,
           rank() OVER (pair ORDER BY x) + (count(*) OVER (PARTITION BY indicator_a, indicator_b, x) - 1) / 2 AS rank_x,
           rank() OVER (pair ORDER BY y) + (count(*) OVER (PARTITION BY indicator_a, indicator_b, y) - 1) / 2 AS rank_y
    FROM paired WINDOW pair AS (PARTITION BY indicator_a, indicator_b)
)
SELECT indicator_a, indicator_b, count(x) AS municipalities,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(rank_x, rank_y) END AS spearman
FROM (SELECT a.indicator AS indicator_a, b.indicator AS indicator_b
      FROM indicators a JOIN indicators b ON a.indicator < b.indicator)
LEFT JOIN ranked USING (indicator_a, indicator_b)
GROUP BY indicator_a, indicator_b
