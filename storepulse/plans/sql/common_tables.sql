-- Tables that several of the statements in this folder and in streaming/sql build on. Times are naive UTC.
WITH
settings AS (
    SELECT
        E' \t\r\n\f' || chr(11) AS white_space,
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number_form,
        '\d{4}(-\d\d?-\d\d?[T ]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d|/\d\d?/\d\d? ([01]?\d|2[0-3]):[0-5]?\d)'
            AS delivery_time_form,
        -- The CSV spellings of a missing value.
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS null_tokens,
        -- The sentiment keywords.
        ['great', 'love', 'excellent', 'amazing', 'fantastic', 'good', 'best', 'perfect', 'awesome',
         'nice', 'clean'] AS praise,
        ['bad', 'worst', 'terrible', 'horrible', 'crash', 'broken', 'useless', 'bug', 'slow',
         'expensive', 'issue', 'problem', 'laggy', 'drain', 'stopped', 'sync'] AS complaints
),

-- The review log.
log AS (
    SELECT * EXCLUDE (part),
        CASE WHEN part.day NOT LIKE '0000%' THEN
            try_cast(part.day || ' ' || coalesce(nullif(left(part.time, 15), ''), '00:00:00') AS TIMESTAMP)
            - to_minutes(coalesce(try_cast(part.sign || part.hours AS INT) * 60
                + try_cast(part.sign || part.minutes AS INT), 0))
        END AS review_at
    FROM (
        SELECT raw_reviews.*,
            regexp_extract(
                trim("at", white_space),
                '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)'
                    || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
                ['day', 'time', 'sign', 'hours', 'minutes']
            ) AS part,
            -- Unicode lower-cases a dotted capital I to two code points, and DuckDB to one.
            lower(replace(content, chr(304), 'i' || chr(775))) AS lowered,
            len(list_filter(praise, lambda word: contains(lowered, word)))::INT AS positive_hits,
            len(list_filter(complaints, lambda word: contains(lowered, word)))::INT AS negative_hits
        FROM raw_reviews, settings
    )
),
current_log AS (
    SELECT * FROM log WHERE line_no IN (SELECT max(line_no) FROM raw_reviews WHERE reviewId IS NOT NULL
        GROUP BY reviewId)
),
log_kpis AS (
    SELECT app_id, count(reviewId) AS total_reviews, avg(score) AS avg_score,
        min(score)::DOUBLE AS min_score, max(score)::DOUBLE AS max_score,
        coalesce(sum(thumbsUpCount), 0)::BIGINT AS total_thumbs_up,
        min(review_at) AS first_review_date, max(review_at) AS last_review_date
    FROM log WHERE app_id IS NOT NULL GROUP BY app_id
),
log_days AS (
    SELECT app_id, review_at::DATE AS date, count(reviewId) AS daily_reviews, avg(score) AS daily_avg_score
    FROM log WHERE app_id IS NOT NULL AND review_at IS NOT NULL GROUP BY ALL
),

-- The catalog and its crawls.
apps AS (
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price, if(isfinite(score), score, NULL) AS score)
        FROM raw_apps
),
app_records AS (
    SELECT appId AS app_id, coalesce(genreId, 'unknown') AS category_id, * EXCLUDE (line_no, score)
    FROM apps WHERE line_no IN (SELECT min(line_no) FROM raw_apps WHERE appId IS NOT NULL GROUP BY appId)
),
crawls AS (
    SELECT * REPLACE (
        timezone('UTC', crawled_at) AS crawled_at,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(score), score, NULL) AS score
    )
    FROM app_crawls
),
sightings AS (
    SELECT appId AS app_id, * FROM crawls
    WHERE line_no IN (SELECT min(line_no) FROM app_crawls WHERE appId IS NOT NULL GROUP BY appId, crawled_at)
),
page_reviews AS (
    SELECT page_id, place::INT AS place, app_id, title, review.* REPLACE (timezone('UTC', review."at") AS "at")
    FROM (SELECT page_id, app_id, unnest(reviews) AS review, generate_subscripts(reviews, 1) AS place FROM review_pages)
    JOIN app_records USING (app_id)
    WHERE review IS NOT NULL
),

-- Both CSV review deliveries, graded.
delivered AS (
    SELECT 'batch' AS feed, line_no, file_name, app_id, app_name, reviewId, userName, score, content, thumbsUpCount,
        "at"
    FROM review_batches
    UNION ALL
    SELECT 'drift', NULL, NULL, appId, appTitle, review_id, username, rating, review_text, likes, review_time
    FROM drifted_reviews
),
graded AS (
    SELECT *,
        CASE WHEN NOT coalesce(score BETWEEN 1 AND 5, false) THEN 'bad_score' WHEN "at" IS NULL THEN 'bad_time'
            ELSE 'accepted' END
            AS outcome
    FROM (
        SELECT feed, line_no, file_name,
            if(d.app_id IN null_tokens, NULL, d.app_id) AS app_id,
            if(d.app_name IN null_tokens, NULL, d.app_name) AS app_name,
            if(d.reviewId IN null_tokens, NULL, d.reviewId) AS reviewId,
            if(d.userName IN null_tokens, NULL, d.userName) AS userName,
            try_cast(regexp_extract(trim(d.score, white_space), '^' || number_form || '$') AS DOUBLE) AS score,
            coalesce(if(d.content IN null_tokens, NULL, d.content), '') AS content,
            coalesce(try_cast(trunc(try_cast(
                regexp_extract(trim(d.thumbsUpCount, white_space), '^' || number_form || '$') AS DOUBLE
            )) AS BIGINT), 0) AS thumbsUpCount,
            try_strptime(regexp_extract(trim(d."at", white_space), '^' || delivery_time_form || '$'),
                ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y-%m-%dT%H:%M:%S']) AS "at",
            lower(replace(d.content, chr(304), 'i' || chr(775))) AS lowered,
            len(list_filter(praise, lambda word: contains(lowered, word)))
                - len(list_filter(complaints, lambda word: contains(lowered, word))) AS praise_lead
        FROM delivered d, settings
    )
),
first_copies AS (
    SELECT * FROM graded WHERE feed = 'batch' QUALIFY line_no = min(line_no) OVER (PARTITION BY reviewId)
),
clean_batch AS (
    SELECT *, (praise_lead > 0 AND score <= 2) OR (praise_lead < 0 AND score >= 4) AS contradiction
    FROM first_copies WHERE outcome = 'accepted'
),

-- The CSV catalog update.
update_lines AS (
    SELECT line_no, fields, CASE WHEN NOT is_csv THEN 'broken_quoting'
        WHEN len(fields) > 8 THEN 'too_many_fields' END AS problem
    FROM (
        SELECT line_no,
            regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS is_csv,
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
                .list_transform(lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))
                .list_transform(lambda field: if(list_contains(null_tokens, field), NULL, field)) AS fields
        FROM catalog_update_lines, settings
        WHERE trim(line, white_space) <> ''
    )
),
update_records AS (
    SELECT line_no, fields[1] AS appId, fields[2] AS title, fields[3] AS developer, fields[7] AS genre, fields,
        line_no = min(line_no) OVER (PARTITION BY fields[1]) AS is_first,
        count(*) OVER (PARTITION BY fields[1]) AS copies
    FROM update_lines WHERE problem IS NULL
),
updated_catalog AS (
    SELECT appId, title, developer, numbers[1] AS score,
        coalesce(try_cast(trunc(numbers[2]) AS BIGINT), 0) AS ratings,
        coalesce(try_cast(trunc(numbers[3]) AS BIGINT), 0) AS installs,
        genre, coalesce(numbers[4], 0) AS price
    FROM (
        SELECT update_records.*,
            list_value(fields[4], fields[5], regexp_replace(fields[6], '[,+]', '', 'g'), replace(fields[8], '$', ''))
                .list_transform(lambda text: try_cast(regexp_extract(trim(text, white_space),
                    '^' || number_form || '$') AS DOUBLE))
                .list_transform(lambda number: if(isfinite(number), number, NULL)) AS numbers
        FROM update_records, settings WHERE is_first
    )
),

-- The raw JSON-lines files.
json_lines AS (
    SELECT feed, line_no, file_name, trim(line, white_space) AS text, text = '' AS is_blank,
        CASE WHEN text LIKE '{%' AND json_valid(text) THEN text END AS record
    FROM (
        SELECT 'apps' AS feed, * FROM app_json_lines UNION ALL SELECT 'reviews', * FROM review_json_lines
    ), settings
),
loadable_records AS (
    SELECT * FROM json_lines WHERE NOT is_blank QUALIFY bool_and(record IS NOT NULL) OVER (PARTITION BY feed, file_name)
),
typed_app_files AS (
    WITH shapes AS (
        SELECT file_name, list_distinct(flatten(list(json_keys(record)))) AS keys
        FROM loadable_records WHERE feed = 'apps' GROUP BY file_name
    ),
    chosen AS (
        SELECT line_no, record, keys,
            list_filter(['realInstalls', 'minInstalls', 'installs'], lambda key: list_contains(keys, key))[1] AS source,
            upper(regexp_replace(trim(record ->> 'installs', white_space), '[,+]', '', 'g')) AS label,
            list_value(record ->> 'score', record ->> 'ratings', record ->> source, record ->> 'price')
                .list_transform(lambda value: try_cast(regexp_extract(trim(value, white_space),
                    '^' || number_form || '$') AS DOUBLE))
                .list_transform(lambda number: if(isfinite(number), number, NULL)) AS numbers
        FROM loadable_records JOIN shapes USING (file_name), settings
        WHERE feed = 'apps'
    )
    SELECT line_no, record ->> if('appId' IN keys, 'appId', 'app_id') AS appId,
        record ->> 'title' AS title, record ->> 'developer' AS developer,
        numbers[1] AS score, try_cast(trunc(numbers[2]) AS BIGINT) AS ratings,
        CASE
            WHEN source <> 'installs' OR json_type(record,
                '$.installs') <> 'VARCHAR' THEN try_cast(trunc(numbers[3]) AS BIGINT)
            WHEN regexp_full_match(label, '\d+(\.\d+)?[KMB]?')
                THEN try_cast(trunc(try_cast(rtrim(label, 'KMB') AS DOUBLE)
                    * 1000 ** strpos('KMB', label[-1])) AS BIGINT)
            ELSE try_cast(regexp_replace(label, '\D', '', 'g') AS BIGINT)
        END AS installs,
        record ->> 'genre' AS genre,
        CASE WHEN 'price' NOT IN keys THEN NULL WHEN (record -> 'free')::VARCHAR = 'true' THEN 0
            ELSE numbers[4] END AS price
    FROM chosen
),
typed_review_files AS (
    SELECT line_no, record ->> 'app_id' AS app_id, record ->> 'app_name' AS app_name, record ->> 'reviewId' AS reviewId,
        record ->> 'userName' AS userName, if(isfinite(numbers[1]), numbers[1], NULL) AS score,
        record ->> 'content' AS content,
        try_cast(trunc(numbers[2]) AS BIGINT) AS thumbsUpCount,
        CASE
            WHEN written LIKE '0000%' THEN NULL
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?)?')
                THEN try_cast(written AS TIMESTAMP)
            WHEN regexp_full_match(written,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
                THEN timezone('UTC', try_cast(written AS TIMESTAMPTZ))
        END AS "at"
    FROM (
        SELECT line_no, record, trim(record ->> 'at', white_space) AS written,
            list_value(record ->> 'score', record ->> 'thumbsUpCount')
                .list_transform(lambda value: try_cast(regexp_extract(trim(value, white_space),
                    '^' || number_form || '$') AS DOUBLE))
                AS numbers
        FROM loadable_records, settings WHERE feed = 'reviews'
    )
),

-- The warehouse models.
staged_apps AS (
    SELECT md5(appId) AS app_key, appId AS app_id, title AS app_name, developer AS developer_name,
        developerId AS developer_id, developerEmail AS developer_email, developerWebsite AS developer_website,
        genre AS category_name, genreId AS category_id, price::VARCHAR::DECIMAL(18, 3) AS price, NOT free AS is_paid,
        installs, score::VARCHAR::DECIMAL(18, 3) AS catalog_rating, ratings::INT AS ratings_count, line_no
    FROM apps WHERE appId IS NOT NULL
),
staged_reviews AS (
    SELECT md5(reviewId) AS review_key, reviewId AS review_id, app_id, app_name, score::INT AS rating,
        thumbsUpCount::INT AS thumbs_up_count, content AS review_text, reviewCreatedVersion AS review_version,
        review_at, line_no, timezone('UTC', landed_at) AS landed_at
    FROM log WHERE reviewId IS NOT NULL
),
category_rows AS (
    SELECT DISTINCT md5(category_id) AS category_key, category_id,
        category_name FROM staged_apps WHERE category_id IS NOT NULL
),
developer_rows AS (
    SELECT md5(developer_name) AS developer_key, developer_name, developer_website, developer_email
    FROM staged_apps WHERE developer_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY developer_name ORDER BY app_id, line_no) = 1
),
date_rows AS (
    SELECT strftime(date, '%Y%m%d')::INT AS date_key, date, year(date)::INT AS year, month(date)::INT AS month,
        quarter(date)::INT AS quarter, (isodow(date) % 7)::INT AS day_of_week, isodow(date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT review_at::DATE AS date FROM staged_reviews WHERE review_at IS NOT NULL)
),
app_rows AS (
    SELECT app_key, app_id, app_name, md5(developer_name) AS developer_key, category_key,
        price, is_paid, installs, catalog_rating, ratings_count
    FROM staged_apps LEFT JOIN category_rows USING (category_id)
),
fact_rows AS (
    SELECT review_key AS review_id, app_key, developer_key, strftime(review_at, '%Y%m%d')::INT AS date_key,
        rating, thumbs_up_count, review_text, review_version, review_at, landed_at
    FROM staged_reviews JOIN app_rows USING (app_id)
),

-- The fact table after each of three high-water-mark loads.
first_load AS (SELECT * FROM fact_rows WHERE landed_at < '2025-01-01'),
second_rows AS (
    SELECT fact_rows.* FROM fact_rows, (
        SELECT max(review_at) AS mark FROM staged_reviews s SEMI JOIN first_load f ON s.review_key = f.review_id
        WHERE landed_at < '2025-07-01'
    )
    WHERE landed_at < '2025-07-01' AND (mark IS NULL OR review_at > mark)
),
second_load AS (SELECT * FROM first_load ANTI JOIN second_rows USING (review_id) UNION ALL SELECT * FROM second_rows),
third_rows AS (
    SELECT fact_rows.* FROM fact_rows, (
        SELECT max(review_at) AS mark FROM staged_reviews s SEMI JOIN second_load f ON s.review_key = f.review_id
    )
    WHERE mark IS NULL OR review_at > mark
),
third_load AS (SELECT * FROM second_load ANTI JOIN third_rows USING (review_id) UNION ALL SELECT * FROM third_rows)
