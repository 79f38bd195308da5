SELECT log_kpis.*, title FROM log_kpis LEFT JOIN raw_apps ON app_id = appId
