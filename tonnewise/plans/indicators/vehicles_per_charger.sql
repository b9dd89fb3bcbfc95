-- Vehicles per charge point at the end of 2025.
SELECT * EXCLUDE (snapshot_date) FROM charger_snapshots WHERE snapshot_date = DATE '2025-12-31'
