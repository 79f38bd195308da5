SELECT line_no, app_id, app_name, reviewId, userName, r.score AS score_x, content, thumbsUpCount, "at",
    appId, title, developer, a.score AS score_y, ratings, installs, genre, price, title IS NULL AS unmatched
FROM clean_batch r LEFT JOIN updated_catalog a ON app_id = appId
