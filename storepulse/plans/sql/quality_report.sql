WITH failures AS (
    SELECT 'stage_apps' AS model, unnest(['app_key', 'app_id', 'app_name', 'catalog_rating']) AS column_name,
        'not_null' AS check_name,
        count(*) - unnest([count(app_key), count(app_id), count(app_name), count(catalog_rating)]) AS failures
    FROM staged_apps
    UNION ALL
    SELECT 'stage_reviews', unnest(['review_key', 'review_id', 'rating', 'app_id']), 'not_null',
        count(*) - unnest([count(review_key), count(review_id), count(rating), count(app_id)])
    FROM staged_reviews
    UNION ALL
    SELECT 'dim_apps', unnest(['app_key', 'app_id']), 'not_null', count(*) - unnest([count(app_key), count(app_id)])
    FROM app_rows
    UNION ALL
    SELECT 'dim_categories', unnest(['category_key', 'category_name']), 'not_null',
        count(*) - unnest([count(category_key), count(category_name)])
    FROM category_rows
    UNION ALL
    SELECT 'dim_developers', 'developer_key', 'not_null', count(*) - count(developer_key) FROM developer_rows
    UNION ALL
    SELECT 'dim_date', 'date_key', 'not_null', count(*) - count(date_key) FROM date_rows
    UNION ALL
    SELECT 'fact_reviews', unnest(['review_id', 'rating', 'app_key', 'date_key']), 'not_null',
        count(*) - unnest([count(review_id), count(rating), count(app_key), count(date_key)])
    FROM fact_rows
    UNION ALL
    SELECT 'stage_apps', 'app_key', 'unique',
        count(*) FROM (SELECT 1 FROM staged_apps GROUP BY app_key HAVING count(app_key) > 1)
    UNION ALL
    SELECT 'stage_reviews', 'review_key', 'unique', count(*)
    FROM (SELECT 1 FROM staged_reviews GROUP BY review_key HAVING count(review_key) > 1)
    UNION ALL
    SELECT 'dim_apps', 'app_key', 'unique',
        count(*) FROM (SELECT 1 FROM app_rows GROUP BY app_key HAVING count(app_key) > 1)
    UNION ALL
    SELECT 'dim_categories', 'category_key', 'unique', count(*)
    FROM (SELECT 1 FROM category_rows GROUP BY category_key HAVING count(category_key) > 1)
    UNION ALL
    SELECT 'dim_developers', 'developer_key', 'unique', count(*)
    FROM (SELECT 1 FROM developer_rows GROUP BY developer_key HAVING count(developer_key) > 1)
    UNION ALL
    SELECT 'dim_date', 'date_key', 'unique',
        count(*) FROM (SELECT 1 FROM date_rows GROUP BY date_key HAVING count(date_key) > 1)
    UNION ALL
    SELECT 'fact_reviews', 'review_id', 'unique', count(*)
    FROM (SELECT 1 FROM fact_rows GROUP BY review_id HAVING count(review_id) > 1)
    UNION ALL
    SELECT 'stage_reviews', 'app_id', 'relationships',
        count(app_id) FROM staged_reviews ANTI JOIN staged_apps USING (app_id)
    UNION ALL
    SELECT 'fact_reviews', 'app_key', 'relationships', count(app_key) FROM fact_rows ANTI JOIN app_rows USING (app_key)
    UNION ALL
    SELECT 'fact_reviews', 'date_key', 'relationships',
        count(date_key) FROM fact_rows ANTI JOIN date_rows USING (date_key)
)
SELECT *, failures = 0 AS passed FROM failures
