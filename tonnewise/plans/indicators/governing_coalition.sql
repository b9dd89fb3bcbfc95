-- The governing parties of every council.
WITH councils AS (
    SELECT *, concat_ws(',', party_1, party_2, party_3, party_4, party_5, party_6, party_7, party_8,
                        other_parties) AS cells,
           [$trim{item} FOR item IN string_split(cells, ',') IF $trim{item} != ''] AS items
    FROM council_rule
)
SELECT row_id, genitive_name AS name, coalesce(array_to_string(items, ','), '') AS parties,
       len(items)::INT AS party_count, coalesce(chair_party, '') AS chair_party
FROM councils LEFT JOIN clean_names ON raw_name = place
