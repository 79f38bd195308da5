SELECT row_number() OVER (ORDER BY avg_score DESC NULLS LAST, app_id) AS place, app_id, title, avg_score, total_reviews
FROM log_kpis LEFT JOIN app_records USING (app_id)
