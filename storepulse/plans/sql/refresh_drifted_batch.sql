SELECT app_id, app_name, reviewId, userName, score, content, thumbsUpCount, "at"
FROM graded WHERE feed = 'drift' AND outcome = 'accepted'
