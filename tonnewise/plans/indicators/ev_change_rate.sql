-- Least-squares growth of the rechargeable share.
SELECT row_id, name, count(share_percent) AS years_present,
       CASE WHEN years_present = 11 THEN regr_slope(share_percent, year) END AS change_rate,
       CASE WHEN years_present >= 2 THEN regr_slope(share_percent, year) END AS rate_with_gaps
FROM rechargeable_share GROUP BY row_id, name
