-- The five category series of every book, in every year that it has a column for.
WITH years AS (
    SELECT book_id, sheet, try_cast(cell AS INT) AS year, min(col_no) AS col_no
    FROM sheet_cells
    WHERE col_no >= 2 AND regexp_full_match(cell, '[0-9]{4}')
      AND ((sheet = 'Alla' AND row_no = 5) OR (sheet = 'E-handel' AND row_no = 6))
    GROUP BY ALL
), countries AS (
    SELECT book_id, cell AS country FROM sheet_cells WHERE sheet = 'E-handel' AND row_no = 7 AND col_no = 1
), categories AS (
    SELECT book_id, sheet, category, min(row_no) AS row_no
    FROM sheet_cells JOIN (VALUES ('Terr_CO2e_foss', 'fossil'), ('Terr_CO2e_bio', 'biogenic'),
        ('Kons_utlandet', 'consumption'), ('Export av oljeprodukter', 'export_of_oil_products')) v(cell, category)
        USING (cell)
    WHERE sheet = 'Alla' AND row_no > 5 AND col_no = 1 GROUP BY ALL
    UNION ALL SELECT book_id, 'E-handel', 'e_commerce', 7 FROM countries
)
SELECT book_id, country, category, year, $number{replace(cell, ' ', '')} AS tonnes,
       cell IS NOT NULL AND tonnes IS NULL AS invalid,
       if(sheet = 'Alla', year BETWEEN 1990 AND 2024, year BETWEEN 2020 AND 2025) AS is_published
FROM categories JOIN years USING (book_id, sheet) LEFT JOIN countries USING (book_id)
LEFT JOIN sheet_cells USING (book_id, sheet, row_no, col_no)
