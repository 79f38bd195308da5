SELECT * EXCLUDE (line_no) FROM staged_apps
