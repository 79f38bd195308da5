WITH snapshots AS (
    SELECT md5(app_id) AS app_key, app_id, title AS app_name, developer AS developer_name, genre AS category_name,
        price::VARCHAR::DECIMAL(18, 3) AS price, NOT free AS is_paid, score::VARCHAR::DECIMAL(18, 3) AS catalog_rating,
        crawled_at AS valid_from
    FROM sightings
),
changes AS (
    SELECT * FROM snapshots
    QUALIFY (app_name, developer_name, category_name, price) IS DISTINCT FROM
        lag((app_name, developer_name, category_name, price)) OVER (PARTITION BY app_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY app_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
FROM changes
