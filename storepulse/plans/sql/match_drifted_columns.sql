WITH cells AS (
    SELECT 'drifted' AS side, name, value FROM drifted_reviews UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'usual', name, value
    FROM review_batches UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (line_no, file_name))))
),
shares AS (
    SELECT side, name, value, count(*) / sum(count(*)) OVER (PARTITION BY side, name) AS share
    FROM cells, settings WHERE value NOT IN null_tokens GROUP BY side, name, value
),
pairs AS (
    SELECT drifted_column, usual_column, count(share) AS shared_values, coalesce(sum(share), 0) AS overlap
    FROM unnest(['appId', 'appTitle', 'review_id', 'username', 'rating', 'review_text', 'likes', 'review_time'])
        AS drifted(drifted_column)
    CROSS JOIN unnest(['app_id', 'app_name', 'reviewId', 'userName', 'score', 'content', 'thumbsUpCount', 'at'])
        AS usual(usual_column)
    LEFT JOIN (
        SELECT d.name AS drifted_column, u.name AS usual_column, least(d.share, u.share) AS share
        FROM shares d JOIN shares u USING (value) WHERE d.side = 'drifted' AND u.side = 'usual'
    ) USING (drifted_column, usual_column)
    GROUP BY ALL
)
SELECT *, overlap > 0 AND NOT EXISTS (
    FROM pairs rival
    WHERE (rival.drifted_column = pairs.drifted_column) <> (rival.usual_column = pairs.usual_column)
        AND rival.overlap > pairs.overlap - 1e-13
) AS proposed
FROM pairs
