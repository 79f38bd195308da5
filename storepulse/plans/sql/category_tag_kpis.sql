SELECT tag, count(DISTINCT app_id) AS apps, count(DISTINCT app_id) FILTER (score IS NOT NULL) AS reviewed_apps,
    count(score) AS reviews, avg(score) AS avg_score
FROM (SELECT DISTINCT app_id, unnest(categories).name AS tag FROM app_records)
LEFT JOIN (SELECT app_id, score FROM raw_reviews WHERE score BETWEEN 1 AND 5) USING (app_id)
WHERE tag IS NOT NULL GROUP BY tag
