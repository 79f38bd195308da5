SELECT app_id, count(reviewId) AS num_reviews, avg(score) AS avg_rating,
    count(*) FILTER (contradiction) AS contradiction_count,
    round_even(contradiction_count * 10000 / count(*), 0) / 100 AS contradiction_rate
FROM clean_batch WHERE app_id IS NOT NULL GROUP BY app_id
