SELECT * FROM (
    SELECT line_no,
        unnest([
            if(realInstalls < minInstalls, 'installs_below_minimum', NULL),
            if(free AND price > 0, 'free_with_price', NULL),
            if(NOT free AND (price IS NULL OR price <= 0), 'paid_without_price', NULL),
            if(NOT is_sound, 'bad_histogram', NULL),
            if(is_sound AND list_sum(histogram) <> ratings, 'histogram_total', NULL)
        ]) AS conflict,
        appId
    FROM (SELECT *, len(histogram) = 5 AND len(list_filter(histogram, lambda count: count >= 0)) = 5 AS is_sound
        FROM apps)
)
WHERE conflict IS NOT NULL
