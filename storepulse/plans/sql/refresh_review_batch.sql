SELECT line_no, app_id, app_name, reviewId, userName, score, content, thumbsUpCount, "at" FROM clean_batch
