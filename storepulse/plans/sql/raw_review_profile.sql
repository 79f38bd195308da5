WITH names AS (
    SELECT ['reviewId', 'app_id', 'app_name', 'userName', 'score', 'content', 'thumbsUpCount', 'reviewCreatedVersion',
        'at']
        AS names
),
counts AS (
    SELECT column_name, value, trim(value, white_space) = '' AS is_blank, count(*) AS n
    FROM (
        SELECT unnest(names) AS column_name,
            unnest([reviewId, app_id, app_name, userName, score::VARCHAR, content, thumbsUpCount::VARCHAR,
                reviewCreatedVersion, "at"])
                AS value
        FROM raw_reviews, names
    ), settings
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(n) FILTER (is_blank), 0)::BIGINT AS blank_values,
    count(value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN counts USING (column_name)
GROUP BY column_name
