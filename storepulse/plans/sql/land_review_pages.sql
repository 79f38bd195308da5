SELECT page_id, place, app_id, nullif(title, '') AS app_name, reviewId, userName, score, content, thumbsUpCount,
    reviewCreatedVersion, replace(strftime("at", '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "at"
FROM page_reviews
