-- The number and range of documents in each published dataset.
SELECT 'municipal_report' AS dataset, 'municipal' AS level, count(*) AS documents,
       min(name) AS first_name, max(name) AS last_name FROM municipal_report
UNION ALL SELECT 'regional_report', 'regional', count(*), min(region), max(region) FROM regional_report
UNION ALL SELECT 'national_report', 'national', count(DISTINCT book_id), min(country), max(country) FROM national_report
UNION ALL SELECT 'municipal_sector_report', 'municipal', count(DISTINCT name), min(name), max(name)
    FROM municipal_sector_report
UNION ALL SELECT 'regional_sector_report', 'regional', count(DISTINCT name), min(name), max(name)
    FROM regional_sector_report
UNION ALL SELECT 'national_sector_report', 'national', count(DISTINCT name), min(name), max(name)
    FROM national_sector_report
