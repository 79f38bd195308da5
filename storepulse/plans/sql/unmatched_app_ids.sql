SELECT app_id, count(*) AS review_rows
FROM clean_batch LEFT JOIN updated_catalog ON app_id = appId
WHERE title IS NULL GROUP BY app_id
