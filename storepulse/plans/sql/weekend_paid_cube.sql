SELECT category_id, pricing, day_type, count(*) AS reviews, avg(score) AS avg_rating,
    avg((score <= 2)::INT) AS low_share
FROM (
    SELECT category_id, CASE free WHEN true THEN 'free' WHEN false THEN 'paid' ELSE 'unknown' END AS pricing,
        if(isodow(review_at) >= 6, 'weekend', 'weekday') AS day_type, score
    FROM current_log JOIN app_records USING (app_id) WHERE review_at IS NOT NULL AND score BETWEEN 1 AND 5
)
GROUP BY CUBE (category_id, pricing, day_type) HAVING count(*) > 0
