WITH weekly AS (
    SELECT app_id, date_trunc('week', review_at)::DATE AS week_start, count(*) AS n, sum(score) AS total,
        avg(score) AS avg_score
    FROM log WHERE app_id IS NOT NULL AND review_at IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY ALL
),
weeks AS (
    SELECT app_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
    FROM weekly GROUP BY app_id
)
SELECT app_id, week_start, coalesce(n, 0) AS reviews, avg_score,
    last_value(avg_score IGNORE NULLS) OVER so_far AS carried_score,
    (sum(n) OVER so_far)::BIGINT AS total_reviews, sum(total) OVER so_far / sum(n) OVER so_far AS lifetime_score
FROM weeks LEFT JOIN weekly USING (app_id, week_start)
WINDOW so_far AS (PARTITION BY app_id ORDER BY week_start)
