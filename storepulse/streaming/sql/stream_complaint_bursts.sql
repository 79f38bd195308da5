WITH marked AS (
    SELECT *, coalesce(review_at > lag(review_at) OVER (PARTITION BY app_id ORDER BY review_at) + INTERVAL 6 HOURS,
        true) AS opens
    FROM log WHERE app_id IS NOT NULL AND review_at IS NOT NULL AND score IN (1, 2)
)
SELECT app_id, min(review_at) AS first_at, max(review_at) AS last_at, count(*) AS complaints,
    coalesce(sum(thumbsUpCount), 0)::BIGINT AS thumbs_up
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY app_id ORDER BY review_at) AS burst FROM marked)
GROUP BY app_id, burst HAVING count(*) >= 3
