WITH RECURSIVE contacts AS (
    SELECT developer, nullif(lower(trim(developerEmail, white_space)), '') AS mailbox,
        nullif(lower(trim(developerWebsite, white_space)), '') AS site
    FROM raw_apps, settings WHERE developer IS NOT NULL
),
links AS (
    SELECT a.developer AS source, b.developer AS target FROM contacts a JOIN contacts b USING (mailbox)
    UNION
    SELECT a.developer, b.developer FROM contacts a JOIN contacts b USING (site)
),
reachable AS (
    SELECT developer, developer AS other FROM contacts
    UNION
    SELECT developer, target FROM reachable JOIN links ON other = source
)
SELECT DISTINCT developer, group_name, count(DISTINCT developer) OVER (PARTITION BY group_name) AS group_size,
    count(DISTINCT appId) OVER (PARTITION BY group_name) AS group_apps
FROM raw_apps JOIN (SELECT developer, min(other) AS group_name FROM reachable GROUP BY developer) USING (developer)
