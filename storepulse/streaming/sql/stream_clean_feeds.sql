SELECT feed, app_id, outcome, count(*) AS row_count, avg(score) FILTER (outcome = 'accepted') AS avg_rating
FROM graded GROUP BY feed, app_id, outcome
