WITH by_calendar AS (
    SELECT DISTINCT app_id, review_at::DATE AS date,
        avg(score) OVER (PARTITION BY app_id ORDER BY review_at::DATE RANGE INTERVAL 13 DAYS PRECEDING)
            AS calendar_score
    FROM log WHERE app_id IS NOT NULL AND review_at IS NOT NULL
)
SELECT app_id, date, daily_avg_score,
    avg(daily_avg_score) OVER (PARTITION BY app_id ORDER BY date ROWS 13 PRECEDING) AS rolling_score, calendar_score
FROM log_days JOIN by_calendar USING (app_id, date)
