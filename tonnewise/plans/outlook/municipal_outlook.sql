-- Trend, budget verdict and net-zero date of every municipality.
SELECT municipality, code, region, o.* EXCLUDE (row_id), cagr_percent
FROM registered_municipalities JOIN territory_totals ON level = 'municipal' AND name = municipality
LEFT JOIN row_outlooks o USING (row_id) LEFT JOIN row_growth_rates USING (row_id)
