-- Sheet rows as records with one column per year.
WITH cells AS (
    SELECT *, CASE sheet WHEN 'Alla' THEN 5 WHEN 'E-handel' THEN 6 END AS header_row FROM sheet_cells
), headers AS (
    SELECT book_id, sheet, 'y' || cell AS heading, min(col_no) AS col_no
    FROM cells WHERE row_no = header_row AND col_no >= 2 GROUP BY ALL
), named AS (
    SELECT book_id, sheet, row_no, CASE WHEN col_no = 1 THEN 'row_label' ELSE heading END AS heading, cell
    FROM cells LEFT JOIN headers USING (book_id, sheet, col_no) WHERE row_no > header_row
)
SELECT * FROM named PIVOT (max(cell) FOR heading IN (
    'row_label', 'y1990', 'y1991', 'y1992', 'y1993', 'y1994', 'y1995', 'y1996', 'y1997', 'y1998', 'y1999',
    'y2000', 'y2001', 'y2002', 'y2003', 'y2004', 'y2005', 'y2006', 'y2007', 'y2008', 'y2009',
    'y2010', 'y2011', 'y2012', 'y2013', 'y2014', 'y2015', 'y2016', 'y2017', 'y2018', 'y2019',
    'y2020', 'y2021', 'y2022', 'y2023', 'y2024', 'y2025'))
