-- Names connected through shared municipal hits.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.term, b.term AS other FROM rank_candidates a JOIN rank_candidates b USING (entity_id)
    WHERE a.match_class <= 2 AND b.match_class <= 2
), reach AS (
    SELECT request AS term, request AS other FROM latest_responses WHERE kind = 'search'
    UNION SELECT reach.term, links.other FROM reach JOIN links ON links.term = reach.other
)
SELECT term, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY term
