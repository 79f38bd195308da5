WITH changes AS (
    SELECT app_id, crawled_at AS changed_at, lag(price) OVER (PARTITION BY app_id ORDER BY crawled_at) AS old_price,
        price AS new_price
    FROM sightings WHERE price IS NOT NULL QUALIFY old_price <> new_price
)
SELECT changes.*,
    count(*) FILTER (review_at < changed_at) AS reviews_before,
    avg(score) FILTER (review_at < changed_at) AS avg_before,
    count(*) FILTER (review_at >= changed_at) AS reviews_after, avg(score) FILTER (review_at >= changed_at) AS avg_after
FROM changes LEFT JOIN log ON log.app_id = changes.app_id AND score BETWEEN 1 AND 5
    AND review_at >= changed_at - INTERVAL 30 DAYS AND review_at < changed_at + INTERVAL 30 DAYS
GROUP BY ALL
