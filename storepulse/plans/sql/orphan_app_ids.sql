SELECT app_id, count(*) AS review_rows FROM first_copies ANTI JOIN raw_apps ON app_id = appId GROUP BY app_id
