WITH sided AS (SELECT lowered, score >= 4 AS is_high FROM log WHERE content IS NOT NULL AND score IN (1, 2, 4, 5)),
totals AS (SELECT count(*) FILTER (is_high) AS high, count(*) FILTER (NOT is_high) AS low FROM sided),
counts AS (
    SELECT word, count(*) FILTER (is_high) AS high_reviews, count(*) FILTER (NOT is_high) AS low_reviews
    FROM (SELECT is_high, unnest(list_distinct(regexp_extract_all(lowered, '\p{L}+'))) AS word FROM sided)
    GROUP BY word HAVING count(*) >= 10
)
SELECT if(ratio > 1, 'positive', 'negative') AS polarity,
    (row_number() OVER (PARTITION BY polarity ORDER BY if(ratio > 1, -ratio, ratio), word))::INT AS place, *
FROM (SELECT counts.*, (high_reviews + 1) * (low + 2) / ((low_reviews + 1) * (high + 2)) AS ratio FROM counts, totals)
WHERE ratio <> 1 QUALIFY place <= 25
