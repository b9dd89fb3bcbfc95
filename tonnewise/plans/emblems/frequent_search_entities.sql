-- Entities with at least one in 500 of all hits.
SELECT entity_id, count(*) AS estimated_hits, (sum(count(*)) OVER ())::BIGINT AS total_hits
FROM rank_candidates GROUP BY entity_id QUALIFY 500 * estimated_hits >= total_hits
