-- Freshly resolved emblems with the coverage of their level.
SELECT level, name, code, region, url, count(url) OVER (PARTITION BY level) AS level_found,
       count(*) OVER (PARTITION BY level) - level_found AS level_missing
FROM search_terms LEFT JOIN resolve_emblem USING (term)
