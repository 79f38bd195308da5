SELECT * EXCLUDE (review_at, landed_at) FROM third_load
