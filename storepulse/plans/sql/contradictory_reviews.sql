SELECT line_no, app_id, userName, score, if(praise_lead > 0, 'positive', 'negative') AS sentiment, content
FROM clean_batch WHERE contradiction
