SELECT app_id, review_at::DATE AS date, if(bool_or(was_stored), 'restated', 'inserted') AS action,
    if(bool_or(was_stored), count(reviewId) FILTER (was_stored), NULL) AS old_reviews,
    avg(score) FILTER (was_stored) AS old_avg_score, count(reviewId) AS daily_reviews, avg(score) AS daily_avg_score
FROM (SELECT *, landed_at < TIMESTAMPTZ '2025-11-01 00:00:00+00' AS was_stored FROM log)
WHERE app_id IS NOT NULL AND review_at IS NOT NULL
GROUP BY app_id, date HAVING NOT bool_and(was_stored)
