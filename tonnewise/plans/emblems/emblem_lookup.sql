-- Stored emblems by exact name, or by a municipality's name without its suffix.
WITH asked AS (
    SELECT 'municipal' AS level, municipality AS name FROM registered_municipalities
    UNION SELECT 'municipal', place FROM climate_plans WHERE place IS NOT NULL
    UNION SELECT 'regional', region FROM emission_cube WHERE region != 'Alla'
)
SELECT a.level, a.name,
       CASE WHEN e.name IS NOT NULL THEN 'exact' WHEN f.name IS NOT NULL THEN 'fallback' ELSE 'none' END AS matched_by,
       CASE WHEN e.name IS NOT NULL THEN e.url ELSE f.url END AS url
FROM asked a LEFT JOIN stored_emblems e ON e.level = a.level AND e.name = a.name
LEFT JOIN stored_emblems f
    ON f.level = a.level AND f.level = 'municipal' AND f.name = $trim{regexp_replace(a.name, 's?( kommun| stad)$', '')}
