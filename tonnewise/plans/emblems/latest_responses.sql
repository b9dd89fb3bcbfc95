-- The response that counts for each request, with its body if that is valid JSON.
SELECT DISTINCT ON (kind, request) kind, request, http_status, if(json_valid(body), body::JSON, NULL) AS document
FROM entity_responses ORDER BY fetched_at DESC, response_id DESC
