SELECT line_no,
    if(l.app_id IN null_tokens, NULL, l.app_id) AS app_id,
    if(l.app_name IN null_tokens, NULL, l.app_name) AS app_name,
    if(l.reviewId IN null_tokens, NULL, l.reviewId) AS reviewId,
    if(l.userName IN null_tokens, NULL, l.userName) AS userName,
    score::DOUBLE AS score,
    if(l.content IN null_tokens, NULL, l.content) AS content,
    thumbsUpCount, review_at AS "at"
FROM log l, settings
