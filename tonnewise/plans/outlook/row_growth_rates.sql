-- The compound annual change of every inventory row.
SELECT row_id, $number{y2015} AS start_tonnes, $number{y2024} AS end_tonnes,
       CASE WHEN start_tonnes != 0 AND end_tonnes / start_tonnes >= 0
            THEN 100 * (pow(end_tonnes / start_tonnes, 1 / 9) - 1) END AS cagr_percent
FROM inventory_rows
