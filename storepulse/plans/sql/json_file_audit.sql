SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (is_blank) AS blank_lines, count(record) AS records,
    total_lines - blank_lines - records AS malformed_lines,
    min(line_no) FILTER (NOT is_blank AND record IS NULL) AS first_bad_line, malformed_lines = 0 AS loadable
FROM json_lines GROUP BY feed, file_name
