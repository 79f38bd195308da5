"""Schemas for the input feeds and the tables shared between jobs."""

RAW_APPS = """
    line_no bigint, appId string, title string, developer string, developerId string,
    developerEmail string, developerWebsite string, genre string, genreId string, free boolean,
    price double, score double, ratings bigint, installs string, minInstalls bigint, realInstalls bigint,
    histogram array<bigint>, categories array<struct<name: string, id: string>>
"""

RAW_REVIEWS = """
    reviewId string, app_id string, app_name string, userName string, score bigint, content string,
    thumbsUpCount bigint, reviewCreatedVersion string, at string, landed_at timestamp
"""

REVIEW_PAGES = """
    page_id bigint, fetch_id bigint, app_id string, page_no int, fetched_at timestamp, next_token string,
    reviews array<struct<
        reviewId: string, userName: string, score: bigint, content: string, thumbsUpCount: bigint,
        reviewCreatedVersion: string, at: timestamp
    >>
"""

APP_CRAWLS = """
    line_no bigint, crawled_at timestamp, appId string, title string, developer string, genre string,
    free boolean, price double, score double, ratings bigint
"""

SENTIMENT_LABELS = "line_no bigint, sentiment string"

FILE_LINES = "line_no bigint, file_name string, line string"

CATALOG_COLUMNS = (
    "appId",
    "title",
    "developer",
    "score",
    "ratings",
    "installs",
    "genre",
    "price",
)

REVIEW_COLUMNS = (
    "app_id",
    "app_name",
    "reviewId",
    "userName",
    "score",
    "content",
    "thumbsUpCount",
    "at",
)

TYPED_CATALOG = """
    line_no bigint, appId string, title string, developer string, score double, ratings bigint,
    installs bigint, genre string, price double
"""

TYPED_REVIEWS = """
    app_id string, app_name string, reviewId string, userName string, score double, content string,
    thumbsUpCount bigint, at timestamp
"""

NUMBERED_REVIEWS = f"line_no bigint, {TYPED_REVIEWS}"

APP_KPIS = """
    app_id string, total_reviews bigint, avg_score double, min_score double, max_score double,
    total_thumbs_up bigint, first_review_date timestamp, last_review_date timestamp, title string
"""

DAILY_APP_METRICS = "app_id string, date date, daily_reviews bigint, daily_avg_score double, title string"

APP_SUMMARY = """
    place bigint, app_id string, title string, total_reviews bigint, avg_score double,
    total_thumbs_up bigint, active_days bigint, last_day date, rolling_score double
"""

FACT_REVIEWS = """
    review_id string, app_key string, developer_key string, date_key int, rating int,
    thumbs_up_count int, review_text string, review_version string
"""

APP_HISTORY = """
    app_key string, app_id string, app_name string, developer_name string, category_name string,
    price decimal(18,3), is_paid boolean, catalog_rating decimal(18,3),
    valid_from timestamp, valid_to timestamp
"""

DAILY_TOTALS = """
    app_id string, date date, daily_reviews bigint, scores bigint, score_sum bigint,
    covers struct<last_line: bigint, checksum: bigint, landed_before: string>,
    replaces struct<daily_reviews: bigint, scores: bigint, score_sum: bigint>
"""
