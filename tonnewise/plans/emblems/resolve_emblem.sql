-- The best-ranked hit with an image for every searched name.
WITH winners AS (
    SELECT DISTINCT ON (term) * FROM rank_candidates JOIN pick_claim_image USING (entity_id)
    WHERE file_name IS NOT NULL ORDER BY hit_rank
)
SELECT request AS term, entity_id, hit_rank, match_class, file_name,
       'https://media.example/file/' || replace(url_encode(file_name), '%2F', '/') AS url
FROM latest_responses LEFT JOIN winners ON winners.term = request WHERE kind = 'search'
