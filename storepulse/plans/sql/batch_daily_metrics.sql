SELECT "at"::DATE AS date, count(reviewId) AS daily_reviews,
    avg(score) AS daily_avg_rating FROM clean_batch GROUP BY ALL
