SELECT review_id AS reviewId, app_id, review_at, landed_at,
    CASE WHEN landed_at < '2025-01-01' THEN 1 WHEN landed_at < '2025-07-01' THEN 2 ELSE 3 END AS first_run
FROM staged_reviews SEMI JOIN app_records USING (app_id)
WHERE review_key NOT IN (SELECT review_id FROM third_load)
QUALIFY line_no = min(line_no) OVER (PARTITION BY review_id)
