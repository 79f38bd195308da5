SELECT 1 AS step, 'refresh_review_batch' AS job,
    (SELECT count(*) FROM review_batches) AS rows_loaded, count(*) AS rows_written
FROM clean_batch
UNION ALL
SELECT 2, 'refresh_drifted_batch', count(*), count(*) FILTER (outcome = 'accepted') FROM graded WHERE feed = 'drift'
UNION ALL
SELECT 3, 'refresh_dirty_batch', count(*), count(*) FILTER (outcome = 'accepted') FROM graded WHERE feed = 'batch'
UNION ALL
SELECT 4, 'refresh_catalog', count(*), count(*) FILTER (is_first) FROM update_records
UNION ALL
SELECT 5, 'sentiment_report', count(*), count(*) FROM clean_batch
