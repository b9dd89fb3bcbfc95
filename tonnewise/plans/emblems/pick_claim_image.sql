-- The emblem file of every fetched entity.
WITH entities AS (
    SELECT request AS entity_id, json_extract(document, '/entities/' || request || '/claims') AS claims,
           [p FOR p IN ['P94', 'P154', 'P18'] IF json_array_length(claims, '/' || p) > 0][1] AS property
    FROM latest_responses WHERE kind = 'claims'
), named AS (
    SELECT *, [replace(json_extract_string(s, '/mainsnak/datavalue/value'), ' ', '_')
               FOR s IN json_extract(json_extract(claims, '/' || property), '$[*]')
               IF json_type(s, '/mainsnak/datavalue/value') = 'VARCHAR'] AS names
    FROM entities
)
SELECT entity_id, property,
       [n FOR n IN names
        IF n != '' AND (property != 'P18' OR regexp_matches(lower(n), 'vapen|coat_of_arms'))][1] AS file_name
FROM named
