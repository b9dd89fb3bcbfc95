-- The stored inventory after all quarterly deliveries.
WITH offers AS (
    SELECT sector, subsector, region, municipality,
           date_trunc('quarter', make_timestamp(epoch_us(received_at))) AS delivery,
           max([epoch_us(published_at), row_id]) AS version
    FROM inventory_rows GROUP BY ALL
), outcomes AS (
    SELECT *, version > max(version) OVER (
        PARTITION BY sector, subsector, region, municipality ORDER BY delivery
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS replaces
    FROM offers
)
SELECT sector, subsector, region, municipality, row_id, edition, published_at, $number{y2024} AS tonnes_2024,
       count(*) FILTER (replaces) AS replacements, count(*) FILTER (NOT replaces) AS stale_offers
FROM current_series JOIN outcomes USING (sector, subsector, region, municipality)
GROUP BY ALL
