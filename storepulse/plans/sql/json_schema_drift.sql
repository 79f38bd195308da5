WITH files AS (
    SELECT feed, file_name, list_distinct(flatten(list(json_keys(record)))) AS fields
    FROM json_lines WHERE record IS NOT NULL GROUP BY feed, file_name
)
SELECT feed, file_name, field, if(field IN fields, 'extra_field', 'missing_field') AS drift,
    avg((field IN fields)::INT) OVER (PARTITION BY feed, field) AS share_of_files
FROM files JOIN (SELECT DISTINCT feed, unnest(fields) AS field FROM files) USING (feed)
QUALIFY (field IN fields) <> (share_of_files > 0.5)
