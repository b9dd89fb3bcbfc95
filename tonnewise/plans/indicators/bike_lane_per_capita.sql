-- Metres of bicycle lane per inhabitant.
WITH lengths AS (
    SELECT row_id, CASE WHEN cell = '-' THEN 0 ELSE $number{cell} END AS metres,
           CASE place WHEN 'Molvang' THEN 'Molvang-Tälen' WHEN 'Ovanlands-Brisby' THEN 'Ovanlands Brisby'
                      ELSE place END AS name
    FROM (SELECT *, unnest([private_m, municipal_m, state_m]) AS cell FROM bicycle_lanes WHERE sheet_row >= 4)
), lanes AS (
    SELECT row_id, name, CASE WHEN count(whole) = 3 THEN sum(whole)::BIGINT END AS metres
    FROM (SELECT *, CASE WHEN abs(metres) <= 1e15 THEN trunc(metres)::BIGINT END AS whole FROM lengths) GROUP BY ALL
)
SELECT lanes.*, inhabitants, metres / nullif(inhabitants, 0) AS metres_per_capita
FROM lanes LEFT JOIN (SELECT DISTINCT ON (name) * FROM population_rows ORDER BY row_id) USING (name)
