WITH monthly AS (
    SELECT app_id, month, keyword, count(*) AS mentions, count(*) / any_value(reviews) AS mention_share,
        avg(score) AS avg_score
    FROM (
        SELECT app_id, date_trunc('month', review_at)::DATE AS month, score,
            count(*) OVER (PARTITION BY app_id, month) AS reviews,
            unnest(list_filter(complaints, lambda word: contains(lowered, word))) AS keyword
        FROM log, settings WHERE app_id IS NOT NULL AND review_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT m.*, coalesce(p.mentions, 0) AS previous_mentions
FROM monthly m LEFT JOIN monthly p ON (p.app_id, p.keyword) = (m.app_id, m.keyword) AND p.month
    + INTERVAL 1 MONTH = m.month
