WITH audiences AS (
    SELECT app_id, userName, count(*) OVER (PARTITION BY app_id) AS size
    FROM raw_reviews WHERE app_id IS NOT NULL AND userName NOT IN ('', 'Anonymous') GROUP BY app_id, userName
),
pairs AS (
    SELECT a.app_id, b.app_id AS competitor_id, count(*) AS shared_reviewers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.userName = b.userName AND a.app_id <> b.app_id
    GROUP BY a.app_id, b.app_id, a.size, b.size HAVING count(*) >= 2
)
SELECT app_id, (row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, shared_reviewers DESC,
    competitor_id))::INT AS place,
    competitor_id, shared_reviewers, similarity
FROM pairs QUALIFY place <= 5
