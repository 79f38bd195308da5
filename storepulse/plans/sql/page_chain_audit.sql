SELECT fetch_id, app_id, count(DISTINCT page_id) AS pages, count(*) - pages AS repeated_deliveries,
    max(page_no) AS last_page,
    greatest(last_page, 0) - count(DISTINCT page_no) FILTER (page_no >= 1) AS missing_pages,
    coalesce(sum(list_count(reviews)) FILTER (delivery = 1), 0)::BIGINT AS review_count,
    bool_or(is_last AND next_token IS NULL) AS finished, finished AND missing_pages = 0 AS complete
FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id) AS delivery,
        page_no = max(page_no) OVER (PARTITION BY fetch_id, app_id) AS is_last
    FROM review_pages
)
GROUP BY fetch_id, app_id
