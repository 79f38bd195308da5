SELECT log_days.*, title FROM log_days LEFT JOIN raw_apps ON app_id = appId
