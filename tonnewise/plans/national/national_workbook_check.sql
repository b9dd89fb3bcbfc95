-- Whether every book is complete and readable.
SELECT book_id, count(DISTINCT category) FILTER (category != 'e_commerce') AS variables,
       min(year) FILTER (category != 'e_commerce') AS first_year,
       max(year) FILTER (category != 'e_commerce') AS last_year,
       count(tonnes) FILTER (category = 'e_commerce') AS e_commerce_years,
       count(*) FILTER (invalid) AS invalid_cells, count(*) FILTER (tonnes IS NULL AND NOT invalid) AS empty_cells,
       coalesce(variables = 4 AND first_year = 1990 AND last_year >= 2023
                AND e_commerce_years = 6 AND invalid_cells = 0, false) AS passed
FROM (SELECT DISTINCT book_id FROM sheet_cells) LEFT JOIN national_category_series USING (book_id)
GROUP BY book_id
