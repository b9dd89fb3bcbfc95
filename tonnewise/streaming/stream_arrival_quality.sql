-- The daily counts after all rows have arrived.
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, edition, count(DISTINCT row_id) AS row_count,
       count(DISTINCT row_id) FILTER (epoch_us(received_at) - epoch_us(published_at) > 720 * 3600e6) AS late_rows,
       count(cell) - count(tonnes) AS junk_cells,
       count(DISTINCT row_id) FILTER (is_total AND tonnes <= 0) AS nonpositive_totals
FROM inventory_rows JOIN inventory_cells USING (row_id) GROUP BY ALL
