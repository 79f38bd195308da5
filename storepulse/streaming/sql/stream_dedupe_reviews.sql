SELECT line_no, reviewId, app_id, score, content, review_at, timezone('UTC', landed_at) AS landed_at
FROM log WHERE line_no IN (SELECT min(line_no) FROM raw_reviews GROUP BY reviewId)
