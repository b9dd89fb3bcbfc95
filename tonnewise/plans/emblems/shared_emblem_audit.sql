-- Names with a shared or inexactly matched emblem.
SELECT term, entity_id, sharing_terms, match_class IN (2, 4) AS inexact, likely_owner
FROM resolve_emblem JOIN (
    SELECT entity_id, count(*) AS sharing_terms,
           first(term ORDER BY match_class, term) FILTER (match_class IN (1, 3)) AS likely_owner
    FROM resolve_emblem GROUP BY entity_id) USING (entity_id)
WHERE inexact OR sharing_terms >= 2
