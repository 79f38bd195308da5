SELECT app_id, title, date, daily_reviews, daily_avg_score,
    avg(daily_avg_score) OVER (ORDER BY date ROWS 13 PRECEDING) AS rolling_score
FROM log_days LEFT JOIN app_records USING (app_id)
WHERE app_id = (SELECT app_id FROM log_kpis ORDER BY total_reviews DESC, app_id LIMIT 1)
