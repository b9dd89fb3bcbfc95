-- Each sector's part in its territory's change since 2015.
WITH changes AS (
    SELECT level, region, municipality, sector, b.tonnes - a.tonnes AS change_tonnes,
           sum(a.tonnes) OVER (PARTITION BY region, municipality) AS base,
           CASE WHEN base > 0 THEN 100 * change_tonnes / base END AS contribution_points
    FROM sector_slice a JOIN sector_slice b USING (level, region, municipality, sector)
    WHERE a.year = 2015 AND b.year = 2024 AND a.tonnes IS NOT NULL AND b.tonnes IS NOT NULL
)
SELECT * EXCLUDE (base), sum(contribution_points) OVER (PARTITION BY region, municipality) AS territory_change_percent
FROM changes
