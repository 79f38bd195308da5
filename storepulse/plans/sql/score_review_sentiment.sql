SELECT line_no, app_id, score, positive_hits, negative_hits,
    CASE WHEN positive_hits > negative_hits THEN 'positive' WHEN positive_hits < negative_hits THEN 'negative'
        ELSE 'neutral' END
        AS sentiment,
    coalesce((sentiment = 'positive' AND score <= 2) OR (sentiment = 'negative' AND score >= 4), false) AS contradiction
FROM log
