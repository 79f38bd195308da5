SELECT phrase, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_phrases
FROM (
    SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS phrase
    FROM (SELECT regexp_extract_all(lowered, '\p{L}+') AS words FROM log WHERE score IN (1, 2))
)
GROUP BY phrase QUALIFY occurrences * 500 >= total_phrases
