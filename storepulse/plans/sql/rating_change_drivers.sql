WITH app_months AS (
    SELECT coalesce(category_id, 'unknown') AS category, date_trunc('month', review_at)::DATE AS month, app_id,
        avg(score) AS score, count(*) / sum(count(*)) OVER period AS share,
        sum(sum(current_log.score)) OVER period / sum(count(*)) OVER period AS mean
    FROM current_log LEFT JOIN app_records USING (app_id)
    WHERE app_id IS NOT NULL AND review_at IS NOT NULL AND current_log.score BETWEEN 1 AND 5
    GROUP BY category, month, app_id
    WINDOW period AS (PARTITION BY category, month)
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM app_months),
comparisons AS (SELECT DISTINCT category, month, mean FROM earlier SEMI JOIN app_months USING (category, month))
SELECT category AS category_id, month, app_id, coalesce(o.share, 0) AS old_share, coalesce(n.share, 0) AS new_share,
    o.score AS old_score, n.score AS new_score, coalesce(new_share * (new_score - old_score), 0) AS rating_effect,
    (new_share - old_share) * (coalesce(old_score, new_score) - comparisons.mean) AS mix_effect
FROM earlier o FULL JOIN app_months n USING (category, month, app_id) JOIN comparisons USING (category, month)
