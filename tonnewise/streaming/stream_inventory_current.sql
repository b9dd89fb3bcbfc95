-- The current inventory after all rows have arrived.
SELECT sector, subsector, region, municipality, row_id, edition, published_at,
       $number{y1990} AS v1990, $number{y2000} AS v2000, $number{y2005} AS v2005, $number{y2010} AS v2010,
       $number{y2015} AS v2015, $number{y2020} AS v2020, $number{y2021} AS v2021, $number{y2022} AS v2022,
       $number{y2023} AS v2023, $number{y2024} AS v2024
FROM current_series
