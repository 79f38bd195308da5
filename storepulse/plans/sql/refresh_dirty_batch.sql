SELECT app_id, count(reviewId) AS num_reviews, avg(score) AS avg_rating,
    round_even(count(*) FILTER (score <= 2) * 10000 / count(*), 0) / 100 AS pct_low_rating,
    min("at") AS first_review, max("at") AS last_review
FROM graded WHERE feed = 'batch' AND outcome = 'accepted' AND app_id IS NOT NULL
GROUP BY app_id
