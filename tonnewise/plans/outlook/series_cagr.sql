-- The compound annual change of every series.
SELECT sector, subsector, region, municipality, start_tonnes, end_tonnes, cagr_percent
FROM current_series JOIN row_growth_rates USING (row_id)
