SELECT app_id, if(score <= 2, 'critical', 'favourable') AS side,
    (row_number() OVER (PARTITION BY app_id, side ORDER BY coalesce(thumbsUpCount, 0) DESC, reviewId))::INT AS place,
    reviewId, score, coalesce(thumbsUpCount, 0) AS thumbs, content
FROM current_log WHERE app_id IS NOT NULL AND score IN (1, 2, 4, 5) QUALIFY place <= 3
