-- Each region's outlook beside the sum of its members'.
SELECT region, r.trend_total, r.budget_total, r.meets_budget, count(m.municipality) AS members,
       count(m.slope) AS fitted_members, count(*) FILTER (m.meets_budget) AS members_within_budget,
       sum(m.trend_total) AS member_trend_total, sum(m.budget_total) AS member_budget_total,
       sum(m.trend_total) <= sum(m.budget_total) AS members_meet_budget
FROM regional_outlook r LEFT JOIN municipal_outlook m USING (region)
GROUP BY ALL
