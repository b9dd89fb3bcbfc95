-- What each source's name join loses, doubles and misses.
WITH names AS (
    SELECT source_name, name, municipality, count(*) AS n
    FROM source_names LEFT JOIN registered_municipalities ON municipality = name
    GROUP BY ALL
)
SELECT source_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (name IS NULL), 0)::BIGINT AS null_names,
       coalesce(sum(n) FILTER (municipality IS NOT NULL), 0)::BIGINT AS matched_rows,
       coalesce(sum(n) FILTER (name IS NOT NULL AND municipality IS NULL), 0)::BIGINT AS unmatched_rows,
       count(municipality) FILTER (n > 1) AS doubled_municipalities,
       (SELECT count(*) FROM registered_municipalities) - count(municipality) AS missing_municipalities
FROM unnest(['ev_shares', 'consumption_municipal', 'procurement_evidence', 'car_registrations', 'climate_plans',
             'procurement_survey', 'council_rule', 'bicycle_lanes', 'population', 'charger_files']) s(source_name)
LEFT JOIN names USING (source_name)
GROUP BY source_name
