SELECT *, stratum_size / count(*) OVER (PARTITION BY app_id, score) AS weight
FROM (
    SELECT reviewId, app_id, score, content, count(*) OVER (PARTITION BY app_id, score) AS stratum_size
    FROM current_log, settings
    WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5 AND trim(content, white_space) <> ''
    QUALIFY row_number() OVER (PARTITION BY app_id, score ORDER BY md5(reviewId), reviewId) <= 3
)
