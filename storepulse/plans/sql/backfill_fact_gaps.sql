SELECT * EXCLUDE (review_at, landed_at) FROM fact_rows ANTI JOIN third_load USING (review_id)
