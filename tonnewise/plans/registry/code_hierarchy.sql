-- Each municipality line of the code list with its region.
SELECT m.row_id, m.code, m.place AS municipality, r.place AS region
FROM territory_codes m
LEFT JOIN (SELECT DISTINCT ON (code) code, place FROM territory_codes ORDER BY row_id) r ON r.code = left(m.code, 6)
WHERE length(m.code) = 12
