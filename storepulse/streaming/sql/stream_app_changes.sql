SELECT app_id, crawled_at AS changed_at, lag(crawled_at) OVER in_time AS previous_at,
    concat_ws(
        ',',
        if(title IS DISTINCT FROM lag(title) OVER in_time, 'title', NULL),
        if(developer IS DISTINCT FROM lag(developer) OVER in_time, 'developer', NULL),
        if(genre IS DISTINCT FROM lag(genre) OVER in_time, 'genre', NULL),
        if(price IS DISTINCT FROM lag(price) OVER in_time, 'price', NULL)
    ) AS changed_fields,
    lag(title) OVER in_time AS old_title, title AS new_title, lag(price) OVER in_time AS old_price, price AS new_price
FROM sightings
WINDOW in_time AS (PARTITION BY app_id ORDER BY crawled_at)
QUALIFY previous_at IS NOT NULL AND changed_fields <> ''
