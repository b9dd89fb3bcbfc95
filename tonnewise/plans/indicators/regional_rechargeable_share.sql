-- Each region's mean share per year, weighted by its municipalities' new cars, and the slope of those means.
WITH shares AS (
    SELECT DISTINCT ON (name, year) name AS municipality, year, share_percent FROM rechargeable_share ORDER BY row_id
), weights AS (
    SELECT DISTINCT ON (municipality, year) municipality, year, weight
    FROM (SELECT row_id, place AS municipality, year, new_cars::DOUBLE AS weight FROM new_car_totals WHERE year < 2025
          UNION ALL SELECT row_id, $trim{place}, 2025, $number{total_cars} FROM car_registrations)
    ORDER BY row_id
), counted AS (
    SELECT * FROM shares JOIN weights USING (municipality, year) WHERE share_percent IS NOT NULL AND weight > 0
), means AS (
    SELECT region, year::INT AS year, count(weight) AS municipalities, coalesce(sum(weight), 0) AS new_cars,
           sum(share_percent * weight) / sum(weight) AS share_percent
    FROM (SELECT *, unnest(range(2015, 2026)) AS year FROM registered_municipalities WHERE region IS NOT NULL)
    LEFT JOIN counted USING (municipality, year)
    GROUP BY region, year
)
SELECT *, CASE WHEN count(share_percent) OVER own = 11 THEN regr_slope(share_percent, year) OVER own END AS change_rate
FROM means
WINDOW own AS (PARTITION BY region)
