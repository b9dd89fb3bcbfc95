-- Municipalities by the decade in which they reach zero.
WITH buckets AS (
    SELECT year(net_zero_date) // 10 * 10 AS decade, slope IS NULL AS is_unknown,
           count(*) AS municipalities, sum(baseline) AS baseline_tonnes
    FROM municipal_outlook GROUP BY ALL
)
SELECT CASE WHEN is_unknown THEN 'unknown' WHEN decade IS NULL THEN 'never' ELSE printf('%04d', decade) END AS bucket,
       municipalities, baseline_tonnes,
       CASE WHEN decade IS NOT NULL THEN sum(municipalities) OVER (ORDER BY decade NULLS LAST) END::BIGINT AS reached,
       100 * reached / (SELECT count(slope) FROM municipal_outlook) AS reached_percent
FROM buckets
