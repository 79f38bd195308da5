WITH stored AS (
    SELECT appId, title, developer, score, ratings, realInstalls AS installs, genre, if(free, 0, price) AS price
    FROM apps WHERE appId IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY appId)
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN updated_catalog USING (appId)
UNION ALL
SELECT u.*,
    CASE
        WHEN s.appId IS NULL THEN 'inserted'
        WHEN u.title IS DISTINCT FROM s.title OR u.developer IS DISTINCT FROM s.developer
            OR u.genre IS DISTINCT FROM s.genre OR u.price IS DISTINCT FROM s.price THEN 'changed'
        ELSE 'refreshed'
    END
FROM updated_catalog u LEFT JOIN stored s ON u.appId = s.appId
WHERE u.appId IS NOT NULL
