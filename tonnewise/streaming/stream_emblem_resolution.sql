-- The stored emblems after all responses have arrived.
SELECT term, entity_id, file_name, url FROM resolve_emblem
