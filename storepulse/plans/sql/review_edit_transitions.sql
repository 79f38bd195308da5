SELECT old_score, score AS new_score, count(*) AS edits, count(DISTINCT reviewId) AS reviews,
    avg(epoch_us(review_at) - epoch_us(old_time)) / 3.6e9 AS avg_hours
FROM (
    SELECT *, lag(score) OVER edits AS old_score, lag(content) OVER edits AS old_content,
        lag(review_at) OVER edits AS old_time
    FROM log WHERE reviewId IS NOT NULL AND review_at IS NOT NULL AND score BETWEEN 1 AND 5
    WINDOW edits AS (PARTITION BY reviewId ORDER BY review_at, line_no)
)
WHERE old_score IS NOT NULL AND (score <> old_score OR content IS DISTINCT FROM old_content)
GROUP BY ALL
