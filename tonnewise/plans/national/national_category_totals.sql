-- The category series with a yearly total.
SELECT book_id, country, category, year, tonnes FROM national_category_series
UNION ALL SELECT book_id, country, 'total', year, coalesce(sum(tonnes), 0) FROM national_category_series GROUP BY ALL
