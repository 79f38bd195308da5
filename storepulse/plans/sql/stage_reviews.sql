SELECT * EXCLUDE (line_no, landed_at) FROM staged_reviews
