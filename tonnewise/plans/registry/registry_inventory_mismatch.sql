-- Municipalities on which the registry and the inventory disagree.
WITH codes AS (
    SELECT municipality, count(DISTINCT code) AS n FROM code_hierarchy WHERE municipality IS NOT NULL GROUP BY ALL
), regions AS (
    SELECT municipality, count(DISTINCT region) AS n, last(region ORDER BY published_at, row_id) AS region
    FROM inventory_rows WHERE is_total AND level = 'municipal' GROUP BY municipality
)
SELECT municipality,
       CASE WHEN i.n IS NULL THEN 'not_in_inventory'
            WHEN c.n IS NULL THEN 'not_in_registry'
            WHEN c.n > 1 OR i.n > 1 THEN 'ambiguous'
            WHEN r.region IS NULL THEN 'no_region'
            WHEN r.region != i.region THEN 'region_differs' END AS problem,
       coalesce(c.n, 0) AS registry_codes, coalesce(i.n, 0) AS inventory_regions,
       r.region AS registry_region, i.region AS inventory_region
FROM codes c JOIN registered_municipalities r USING (municipality) FULL JOIN regions i USING (municipality)
WHERE problem IS NOT NULL
