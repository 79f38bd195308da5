WITH entries AS (
    SELECT feed, records, field,
        CASE json_type(record, '/' || field)
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'long'
            WHEN 'UBIGINT' THEN 'long'
            ELSE lower(json_type(record, '/' || field))
        END AS kind
    FROM (
        SELECT feed, record, count(*) OVER (PARTITION BY feed) AS records,
            unnest(list_distinct(json_keys(record))) AS field
        FROM json_lines WHERE record IS NOT NULL
    )
)
SELECT feed, field, count(*) AS present, any_value(records) - count(*) AS absent, count(*) - count(kind) AS null_values,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
    CASE WHEN count(DISTINCT kind) = 1 THEN kinds WHEN kinds = 'double,long' THEN 'double'
        ELSE 'string' END AS inferred_type
FROM entries GROUP BY feed, field
