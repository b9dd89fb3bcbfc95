-- Requests that an emblem refresh still needs.
WITH needed AS (
    SELECT 'search' AS kind, term AS request FROM search_terms
    UNION SELECT 'claims', c.entity_id
    FROM search_terms JOIN rank_candidates c USING (term) JOIN resolve_emblem w USING (term)
    WHERE w.hit_rank IS NULL OR c.hit_rank < w.hit_rank
)
SELECT kind, request,
       CASE WHEN n IS NULL THEN 'never' WHEN coalesce(http_status, 0) != 200 THEN 'failed'
            WHEN coalesce(json_type(document), '') != 'OBJECT' OR json_exists(document, '$.error') THEN 'unreadable'
       END AS reason,
       coalesce(n, 0) AS attempts
FROM needed LEFT JOIN latest_responses USING (kind, request)
LEFT JOIN (SELECT kind, request, count(DISTINCT response_id) AS n FROM entity_responses GROUP BY ALL)
    USING (kind, request)
WHERE reason IS NOT NULL
