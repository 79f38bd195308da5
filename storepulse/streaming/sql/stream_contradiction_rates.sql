SELECT coalesce(category_id, 'unknown') AS category_id, date_trunc('week', review_at)::DATE AS week_start,
    count(*) AS reviews,
    count(*) FILTER ((positive_hits > negative_hits AND score <= 2) OR (positive_hits < negative_hits AND score >= 4))
        AS contradictions
FROM log LEFT JOIN app_records USING (app_id)
WHERE review_at IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY ALL
