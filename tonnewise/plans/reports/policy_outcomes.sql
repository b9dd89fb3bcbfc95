-- Verdicts and median change by party, chair, procurement score and plan.
WITH councils AS (
    SELECT DISTINCT ON (name) * FROM governing_coalition ORDER BY row_id
), members AS (
    SELECT name, 'party' AS factor, unnest(string_split(parties, ',')) AS group_name FROM councils WHERE parties != ''
    UNION SELECT name, 'chair', chair_party FROM councils WHERE chair_party != ''
    UNION (SELECT DISTINCT ON (name) name, 'procurement', score::VARCHAR FROM procurement_score ORDER BY row_id)
    UNION SELECT municipality, 'plan', if(plan_link LIKE 'http%', 'yes', 'no') FROM climate_plan_attach
)
SELECT factor, group_name, count(*) AS municipalities, count(meets_budget) AS judged,
       count(*) FILTER (meets_budget) AS within_budget, median(cagr_percent) AS median_cagr_percent
FROM members JOIN municipal_outlook ON municipality = name GROUP BY ALL
