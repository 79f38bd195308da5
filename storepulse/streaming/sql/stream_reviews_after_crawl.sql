SELECT crawls.line_no AS crawl_line, log.line_no AS review_line, app_id, crawled_at, review_at,
    crawls.score AS store_score, log.score AS review_score
FROM crawls JOIN log ON appId = app_id AND review_at >= crawled_at AND review_at < crawled_at + INTERVAL 7 DAYS
WHERE log.score BETWEEN 1 AND 5
