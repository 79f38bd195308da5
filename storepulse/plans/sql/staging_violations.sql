SELECT * FROM (
    SELECT 'stage_apps' AS model, line_no,
        unnest([
            if(app_name IS NULL, 'null_app_name', NULL),
            if(catalog_rating IS NULL, 'null_catalog_rating', NULL),
            if(count(*) OVER (PARTITION BY app_id) > 1, 'repeated_key', NULL)
        ]) AS rule,
        app_id AS record_id
    FROM staged_apps
    UNION ALL
    SELECT 'stage_reviews', line_no,
        unnest([
            if(rating IS NULL, 'null_rating', NULL),
            if(app_id IS NULL, 'null_app_id', NULL),
            if(count(*) OVER (PARTITION BY review_id) > 1, 'repeated_key', NULL),
            if(app_id IS NOT NULL AND appId IS NULL, 'unknown_app', NULL)
        ]),
        review_id
    FROM staged_reviews LEFT JOIN app_records USING (app_id)
)
WHERE rule IS NOT NULL
