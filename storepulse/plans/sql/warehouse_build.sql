SELECT 'stage_apps' AS model, count(*) AS row_count, count(DISTINCT app_key) AS distinct_keys FROM staged_apps
UNION ALL SELECT 'stage_reviews', count(*), count(DISTINCT review_key) FROM staged_reviews
UNION ALL SELECT 'dim_categories', count(*), count(DISTINCT category_key) FROM category_rows
UNION ALL SELECT 'dim_developers', count(*), count(DISTINCT developer_key) FROM developer_rows
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key) FROM date_rows
UNION ALL SELECT 'dim_apps', count(*), count(DISTINCT app_key) FROM app_rows
UNION ALL SELECT 'fact_reviews', count(*), count(DISTINCT review_id) FROM fact_rows
UNION ALL SELECT 'dim_apps_scd', count(*), count(*) FROM app_records
