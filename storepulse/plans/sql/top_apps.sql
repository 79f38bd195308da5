SELECT log_kpis.*, title FROM log_kpis LEFT JOIN app_records USING (app_id) ORDER BY total_reviews DESC, app_id LIMIT 10
