SELECT app_id, CASE WHEN in_new THEN 'resolved' WHEN in_old THEN 'newly_orphaned' ELSE 'still_orphaned' END AS status,
    count(*) AS review_rows
FROM (
    SELECT app_id, EXISTS (FROM raw_apps WHERE appId = app_id) AS in_old,
        EXISTS (FROM updated_catalog WHERE appId = app_id) AS in_new
    FROM first_copies
)
WHERE NOT (in_old AND in_new) GROUP BY ALL
