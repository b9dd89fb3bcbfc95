-- Every year's cell of every inventory row, with its number.
SELECT row_id, substr(heading, 2)::INT AS year, cell, $number{cell} AS tonnes
FROM inventory_rows UNPIVOT INCLUDE NULLS (
    cell FOR heading IN (y1990, y2000, y2005, y2010, y2015, y2020, y2021, y2022, y2023, y2024))
