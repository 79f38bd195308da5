SELECT app_id, review_at::DATE AS date, count(reviewId) FILTER (NOT is_late) AS daily_reviews,
    avg(score) FILTER (NOT is_late) AS daily_avg_score, count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, timezone('UTC', landed_at) > review_at + INTERVAL 168 HOURS AS is_late FROM log)
WHERE app_id IS NOT NULL AND review_at IS NOT NULL GROUP BY ALL
