SELECT app_id, count(*) AS raw_rows, count(reviewId) AS lenient_reviews, avg(score) AS lenient_avg,
    count(reviewId) FILTER (is_kept) AS strict_reviews, avg(score) FILTER (is_kept) AS strict_avg,
    count(DISTINCT reviewId) FILTER (appId IS NOT NULL) AS warehouse_reviews
FROM (
    SELECT raw_reviews.*,
        line_no = min(line_no) OVER (PARTITION BY reviewId) AND score BETWEEN 1 AND 5
        AND try_strptime(regexp_extract(trim("at", white_space), '^' || delivery_time_form || '$'),
            ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL AS is_kept
    FROM raw_reviews, settings
) LEFT JOIN app_records USING (app_id)
WHERE app_id IS NOT NULL GROUP BY app_id
