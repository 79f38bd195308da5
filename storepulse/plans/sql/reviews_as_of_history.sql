SELECT log.line_no, reviewId, log.app_id, review_at, crawled_at IS NOT NULL AS listed,
    title AS app_name, developer AS developer_name, genre AS category_name, price
FROM log LEFT JOIN sightings ON log.app_id = sightings.app_id AND crawled_at <= review_at
QUALIFY row_number() OVER (PARTITION BY log.line_no ORDER BY crawled_at DESC) = 1
