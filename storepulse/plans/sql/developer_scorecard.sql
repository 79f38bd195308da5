WITH portfolios AS (
    SELECT developer, count(*) AS apps, count(*) FILTER (NOT free) AS paid_apps,
        coalesce(sum(realInstalls), 0)::BIGINT AS installs
    FROM app_records WHERE developer IS NOT NULL GROUP BY developer
),
reviewed AS (
    SELECT developer, app_id, score, count(*) OVER (PARTITION BY app_id) AS app_reviews
    FROM current_log JOIN app_records USING (app_id) WHERE score BETWEEN 1 AND 5
)
SELECT portfolios.*, count(score) AS reviews, avg(score) AS avg_rating, median(score::DOUBLE) AS median_rating,
    first(app_id ORDER BY app_reviews DESC, app_id) AS top_app_id
FROM portfolios LEFT JOIN reviewed USING (developer) GROUP BY ALL
