-- The three largest sectors of every territory.
SELECT level, region, municipality, (row_number() OVER largest_first)::INT AS sector_rank, sector, tonnes,
       share_percent, sum(share_percent) OVER largest_first AS cumulative_percent
FROM (SELECT *, 100 * tonnes / sum(tonnes) OVER (PARTITION BY region, municipality) AS share_percent
      FROM sector_slice WHERE year = 2024 AND tonnes > 0)
WINDOW largest_first AS (PARTITION BY region, municipality ORDER BY tonnes DESC, sector)
QUALIFY sector_rank <= 3
