WITH reviews AS (
    SELECT app_id, if(reviewId IN null_tokens, NULL, reviewId) AS reviewId, score, thumbsUpCount, "at"
    FROM typed_review_files, settings WHERE app_id NOT IN null_tokens
),
titles AS (SELECT appId AS app_id, if(title IN null_tokens, NULL, title) AS title FROM typed_app_files, settings),
measures AS (
    SELECT 'day' AS grain, app_id, "at"::DATE AS date, count(reviewId) AS reviews, avg(score) AS avg_score
    FROM reviews WHERE "at" IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'app' AS grain, app_id, count(reviewId) AS reviews, avg(score) AS avg_score, min(score) AS min_score,
        max(score) AS max_score, coalesce(sum(thumbsUpCount), 0)::BIGINT AS total_thumbs_up,
        min("at") AS first_review_date, max("at") AS last_review_date
    FROM reviews GROUP BY ALL
)
SELECT grain, app_id, date, title, measures.* EXCLUDE (grain, app_id, date)
FROM measures LEFT JOIN titles USING (app_id)
