-- The stored shares in percent, extended with the registrations of 2025.
WITH release AS (
    SELECT DISTINCT ON (name) $trim{place} AS name,
           (coalesce($number{electric}, 0) + coalesce($number{plug_in}, 0)) / nullif($number{total_cars}, 0) AS fraction
    FROM car_registrations ORDER BY row_id
)
SELECT row_id, place AS name, substr(heading, 2)::INT AS year,
       CASE WHEN isfinite(fraction) THEN fraction * 100 END AS share_percent
FROM ev_shares UNPIVOT INCLUDE NULLS (
    fraction FOR heading IN (y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024))
UNION ALL SELECT row_id, place, 2025, fraction * 100 FROM ev_shares LEFT JOIN release ON name = place
