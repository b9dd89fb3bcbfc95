-- The ranked hits of every search.
WITH listed AS (
    SELECT request AS term, unnest(hits) AS hit, generate_subscripts(hits, 1)::INT AS search_position
    FROM (SELECT request, json_extract(document, '$.search[*]') AS hits FROM latest_responses WHERE kind = 'search')
), keyed AS (
    SELECT *, (hit ->> '$.id') AS entity_id, coalesce(hit ->> '$.label', '') AS label,
           [regexp_replace($trim{t}, '(?i)( kommun|s kommun| stad|s stad| municipality)$', '')
            FOR t IN [term, label]] AS cut,
           $trim{cut[1]} = $trim{cut[2]} AS is_exact,
           contains(lower(label), 'kommun') OR contains(lower(label), 'municipality') AS is_municipal
    FROM listed
), classified AS (
    SELECT *, CASE WHEN is_exact AND is_municipal THEN 1 WHEN is_municipal THEN 2
                   WHEN is_exact THEN 3 ELSE 4 END AS match_class
    FROM keyed WHERE entity_id IS NOT NULL
)
SELECT term, (row_number() OVER (PARTITION BY term ORDER BY match_class, search_position))::INT AS hit_rank,
       entity_id, label, search_position, match_class
FROM classified
