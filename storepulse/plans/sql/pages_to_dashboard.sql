WITH kpis AS (
    SELECT app_id, title, count(reviewId) AS total_reviews, avg(score) AS avg_score,
        coalesce(sum(thumbsUpCount), 0)::BIGINT AS total_thumbs_up, count(DISTINCT "at"::DATE) AS active_days,
        max("at")::DATE AS last_day
    FROM page_reviews GROUP BY ALL
),
recent_days AS (
    SELECT app_id, "at"::DATE AS date, avg(score) AS mean FROM page_reviews WHERE "at" IS NOT NULL GROUP BY app_id, date
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY date DESC) <= 14
)
SELECT row_number() OVER (ORDER BY avg_score DESC NULLS LAST, app_id) AS place, *
FROM kpis LEFT JOIN (SELECT app_id, avg(mean) AS rolling_score FROM recent_days GROUP BY app_id) USING (app_id)
