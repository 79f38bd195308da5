SELECT date_trunc('month', review_at)::DATE AS month, count(*) AS row_count, count(DISTINCT reviewId) AS reviews,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars, min(line_no) AS first_line, max(line_no) AS last_line,
    1 + (timezone('UTC', max(landed_at)) >= '2025-01-01')::INT
        + (timezone('UTC', max(landed_at)) >= '2025-07-01')::INT AS last_run
FROM log GROUP BY month
