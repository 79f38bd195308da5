SELECT *, lag(version) OVER releases AS previous_version, avg_score - lag(avg_score) OVER releases AS score_shift
FROM (
    SELECT app_id, reviewCreatedVersion AS version, count(*) AS reviews, avg(score) AS avg_score
    FROM current_log
    WHERE app_id IS NOT NULL AND score BETWEEN 1 AND 5
        AND regexp_full_match(reviewCreatedVersion, '\d{1,9}(\.\d{1,9})*')
    GROUP BY ALL
)
WINDOW releases AS (PARTITION BY app_id ORDER BY string_split(version, '.')::INT[], version)
