-- What a refresh changes in the stored lists.
SELECT level, name, o.url AS old_url, n.url AS new_url,
       CASE WHEN o.name IS NULL THEN 'inserted' WHEN n.name IS NULL THEN 'deleted'
            WHEN o.url IS NOT DISTINCT FROM n.url THEN 'unchanged' WHEN n.url IS NULL THEN 'cleared'
            ELSE 'updated' END AS change
FROM stored_emblems o FULL JOIN emblem_refresh n USING (level, name)
