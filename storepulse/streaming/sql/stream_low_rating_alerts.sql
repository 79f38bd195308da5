SELECT app_id, period_start, period_start + INTERVAL 24 HOURS AS period_end, count(*) AS reviews,
    count(*) FILTER (score <= 2) AS low_reviews, avg(score) AS avg_score
FROM (
    SELECT app_id, score, time_bucket(INTERVAL 6 HOURS, review_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM log WHERE app_id IS NOT NULL AND review_at IS NOT NULL AND score BETWEEN 1 AND 5
)
GROUP BY app_id, period_start HAVING reviews >= 5 AND low_reviews * 2 > reviews
