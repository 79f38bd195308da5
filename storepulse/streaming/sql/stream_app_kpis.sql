SELECT * FROM log_kpis
