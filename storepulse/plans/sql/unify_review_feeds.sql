SELECT reviewId, feed, app_id, score, content, "at", count(*) OVER (PARTITION BY reviewId) AS copies
FROM (
    SELECT reviewId, 'log' AS feed, app_id, score::DOUBLE AS score, coalesce(content, '') AS content,
        review_at AS "at" FROM log
    UNION ALL
    SELECT reviewId, feed, app_id, score, content, "at" FROM graded
)
WHERE reviewId IS NOT NULL AND "at" IS NOT NULL AND score BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY reviewId
    ORDER BY "at" DESC, list_position(['log', 'batch', 'drift'], feed), score DESC, content, app_id NULLS LAST
) = 1
