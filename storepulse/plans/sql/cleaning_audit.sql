SELECT file_name, count(*) AS loaded, count(*) FILTER (NOT is_first) AS duplicates,
    count(*) FILTER (is_first AND outcome = 'bad_score') AS bad_scores,
    count(*) FILTER (is_first AND outcome = 'bad_time') AS bad_times,
    count(*) FILTER (is_first AND outcome = 'accepted') AS kept
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY reviewId) AS is_first FROM graded WHERE feed = 'batch')
GROUP BY file_name
