-- The latest two snapshots of every name after all files have arrived.
SELECT level, name, snapshot_date, vehicles_per_point, lag(snapshot_date) OVER history AS previous_date,
       lag(vehicles_per_point) OVER history AS previous_per_point,
       charge_points - lag(charge_points) OVER history AS added_points
FROM charger_snapshots
WINDOW history AS (PARTITION BY level, name ORDER BY snapshot_date)
QUALIFY lead(snapshot_date) OVER history IS NULL
