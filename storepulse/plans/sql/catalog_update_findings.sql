SELECT line_no, 'repeated_id' AS finding, appId, title, developer FROM update_records WHERE copies > 1
UNION ALL
SELECT line_no, 'missing_score', appId, title, developer FROM update_records WHERE is_first AND fields[4] IS NULL
UNION ALL
SELECT line_no, problem, NULL, NULL, NULL FROM update_lines WHERE problem IS NOT NULL
