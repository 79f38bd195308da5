SELECT CASE grouping(category_id, year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'category' ELSE 'all'
    END AS grain,
    category_id, year, quarter, month, count(*) AS reviews, count(DISTINCT app_id) AS apps, avg(score) AS avg_rating,
    coalesce(sum(thumbsUpCount), 0)::BIGINT AS thumbs_up
FROM (
    SELECT *, year(review_at)::INT AS year, quarter(review_at)::INT AS quarter, month(review_at)::INT AS month
    FROM current_log JOIN app_records USING (app_id) WHERE review_at IS NOT NULL AND score BETWEEN 1 AND 5
)
GROUP BY ROLLUP (category_id, year, quarter, month) HAVING count(*) > 0
