-- The record that counts for each level, name and snapshot.
WITH titled AS (
    SELECT *, string_split($trim{place}, '') AS letters,
           array_to_string([CASE WHEN regexp_matches(letters[i - 1], '\pL') THEN lower(c) ELSE upper(c) END
                            FOR c, i IN letters], '') AS title
    FROM charger_csv_scan WHERE place IS NOT NULL AND tier IN ('municipal', 'regional')
)
SELECT DISTINCT ON (level, name, snapshot_date) tier AS level,
       CASE WHEN tier = 'regional' THEN regexp_replace(title, ' Län$', ' län') ELSE title END AS name,
       snapshot_date, vehicles, charge_points, vehicles / nullif(charge_points, 0) AS vehicles_per_point
FROM titled ORDER BY file_id DESC, charge_points DESC NULLS LAST, vehicles DESC NULLS LAST
