-- The stored outlooks after all rows have arrived.
SELECT o.municipality, o.region, row_id, edition, slope, trend_total, budget_total, meets_budget, net_zero_date
FROM municipal_outlook o JOIN territory_totals t ON t.level = 'municipal' AND name = o.municipality
JOIN inventory_rows USING (row_id)
