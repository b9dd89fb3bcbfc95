-- Stored subtotals that differ from the sum of their children.
WITH families AS (
    SELECT 'subsector' AS check_name, p.*, c.edition AS child, c.tonnes AS part
    FROM inventory_facts p
    LEFT JOIN (FROM inventory_facts WHERE subsector != 'Alla') c USING (sector, region, municipality, year)
    WHERE p.subsector = 'Alla' AND p.sector != 'Alla'
    UNION ALL
    SELECT 'sector', p.*, c.edition, c.tonnes
    FROM inventory_facts p
    LEFT JOIN (FROM inventory_facts WHERE sector != 'Alla') c USING (subsector, region, municipality, year)
    WHERE p.sector = 'Alla' AND p.subsector = 'Alla'
    UNION ALL
    SELECT 'municipality', p.*, c.edition, c.tonnes
    FROM inventory_facts p
    LEFT JOIN (FROM inventory_facts WHERE municipality != 'Alla') c USING (sector, subsector, region, year)
    WHERE p.municipality = 'Alla' AND p.region != 'Alla'
    UNION ALL
    SELECT 'region', p.*, c.edition, c.tonnes
    FROM inventory_facts p
    LEFT JOIN (FROM inventory_facts WHERE region != 'Alla') c USING (sector, subsector, municipality, year)
    WHERE p.region = 'Alla' AND p.municipality = 'Alla'
)
SELECT check_name, sector, subsector, region, municipality, year, tonnes AS stored,
       coalesce(sum(part), 0) AS summed, tonnes - summed AS gap,
       count(child) AS children, count(child) - count(part) AS null_children
FROM families
GROUP BY check_name, sector, subsector, region, municipality, year, tonnes
HAVING abs(gap) > 1 + 0.001 * abs(tonnes)
