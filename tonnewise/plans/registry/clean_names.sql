-- Every official name under both cleaning rules.
WITH raw AS (
    SELECT place FROM territory_codes
    UNION SELECT place FROM climate_plans
    UNION SELECT place FROM council_rule
    UNION SELECT place FROM territory_lists WHERE list_name = 'procurement_survey'
), forms AS (
    SELECT place, $trim{place} AS trimmed,
           regexp_replace(place, ' kommun| stad', '', 'g') AS stem,
           regexp_replace(trimmed, ' kommun| stad', '', 'g') AS trimmed_stem
    FROM raw WHERE place IS NOT NULL
), protected AS (
    SELECT municipality FROM registered_municipalities WHERE municipality LIKE '%s'
)
SELECT place AS raw_name,
       CASE WHEN trimmed = 'Trelu kommun' THEN 'Trelun'
            WHEN trimmed = 'Region Skarvlö (kommun)' THEN 'Skarvlö'
            WHEN trimmed_stem IN (FROM protected) THEN trimmed_stem
            ELSE regexp_replace(trimmed, 's?( kommun| stad)', '', 'g') END AS clean_name,
       CASE WHEN place = 'Trelu kommun' THEN 'Trelun'
            WHEN place = 'Region Skarvlö (kommun)' THEN 'Skarvlö'
            WHEN stem IN (FROM protected) THEN stem
            ELSE regexp_replace(stem, 's$', '') END AS genitive_name
FROM forms
