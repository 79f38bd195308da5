SELECT * EXCLUDE (review_at, landed_at) FROM fact_rows
