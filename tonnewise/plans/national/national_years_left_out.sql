-- The years outside the published ranges, with the figures that they hold.
SELECT category, year, count(*) AS books, count(tonnes) AS figures
FROM all_national_figures WHERE NOT is_published GROUP BY ALL
