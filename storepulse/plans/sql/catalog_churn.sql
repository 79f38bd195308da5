WITH by_crawl AS (SELECT crawled_at, list(app_id) AS seen FROM sightings GROUP BY crawled_at),
compared AS (
    SELECT *, lag(seen, 1, []) OVER (ORDER BY crawled_at) AS previous,
        coalesce(flatten(list(seen) OVER (ORDER BY crawled_at ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)), [])
            AS known
    FROM by_crawl
)
SELECT crawled_at, len(seen) AS apps, len(seen) - len(list_intersect(seen, known)) AS new_apps,
    len(list_intersect(seen, known)) - len(list_intersect(seen, previous)) AS returned_apps,
    len(previous) - len(list_intersect(seen, previous)) AS missing_apps
FROM compared
