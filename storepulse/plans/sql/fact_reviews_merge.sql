SELECT review_key AS review_id, md5(app_id) AS app_key, md5(developer) AS developer_key,
    strftime(review_at, '%Y%m%d')::INT AS date_key, rating, thumbs_up_count, review_text, review_version
FROM staged_reviews JOIN app_records USING (app_id)
QUALIFY row_number() OVER (PARTITION BY review_key ORDER BY landed_at DESC, line_no DESC) = 1
