SELECT app_id, app_name, reviewId, userName, score::DOUBLE AS score, content, thumbsUpCount, review_at AS "at"
FROM log
