SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, app_id))::INT AS place, app_id,
    title,
    count(*) AS total_reviews, count(*) / sum(count(*)) OVER (PARTITION BY category_id) AS category_share
FROM raw_reviews JOIN app_records USING (app_id) WHERE reviewId IS NOT NULL
GROUP BY category_id, app_id, title QUALIFY place <= 3
