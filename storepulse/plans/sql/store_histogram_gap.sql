SELECT app_id, stars, histogram[stars] AS store_ratings, count(*) FILTER (score = stars) AS reviews,
    histogram[stars] / list_sum(histogram) AS store_share, avg((score = stars)::INT) AS review_share
FROM current_log JOIN (SELECT app_id, histogram, unnest([1, 2, 3, 4, 5]) AS stars FROM app_records) USING (app_id)
WHERE score BETWEEN 1 AND 5 AND len(histogram) = 5 AND list_count(histogram) = 5
    AND list_min(histogram) >= 0 AND list_sum(histogram) > 0
GROUP BY app_id, stars, histogram
