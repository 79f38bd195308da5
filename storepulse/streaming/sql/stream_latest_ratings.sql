SELECT app_id, count(*) FILTER (score = 1) AS stars_1, count(*) FILTER (score = 2) AS stars_2,
    count(*) FILTER (score = 3) AS stars_3, count(*) FILTER (score = 4) AS stars_4,
    count(*) FILTER (score = 5) AS stars_5,
    count(*) AS reviews, avg(score) AS avg_score
FROM current_log WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY app_id
