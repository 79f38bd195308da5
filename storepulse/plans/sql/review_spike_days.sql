SELECT DISTINCT app_id, date, count(*) OVER same_day AS reviews, avg(score) OVER same_day AS avg_score,
    count(*) OVER days_before AS prior_reviews, avg(score) OVER days_before AS prior_avg_score
FROM (SELECT *, review_at::DATE AS date FROM current_log)
WHERE app_id IS NOT NULL AND date IS NOT NULL AND score BETWEEN 1 AND 5
WINDOW same_day AS (PARTITION BY app_id, date),
    days_before AS (PARTITION BY app_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING
        AND INTERVAL 1 DAY PRECEDING)
QUALIFY reviews >= 5 AND 7 * reviews > prior_reviews AND date - min(date) OVER (PARTITION BY app_id) >= 28
