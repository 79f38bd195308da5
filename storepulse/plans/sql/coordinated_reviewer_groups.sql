WITH RECURSIVE five_stars AS (
    SELECT DISTINCT userName, app_id,
        review_at::DATE AS date FROM log WHERE score = 5 AND userName NOT IN ('', 'Anonymous')
),
links AS (
    SELECT a.userName AS source, b.userName AS target FROM five_stars a JOIN five_stars b USING (app_id, date)
    WHERE a.userName <> b.userName GROUP BY ALL HAVING count(DISTINCT app_id) >= 2
),
reachable AS (
    SELECT source AS userName, source AS other FROM links
    UNION
    SELECT userName, target FROM reachable JOIN links ON other = source
)
SELECT userName, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY userName HAVING count(*) >= 3
