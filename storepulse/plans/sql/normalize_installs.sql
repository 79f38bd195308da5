SELECT line_no, appId, installs,
    CASE
        WHEN regexp_full_match(label, '\d+(\.\d+)?[KMB]?')
            THEN try_cast(trunc(try_cast(rtrim(label, 'KMB') AS DOUBLE) * 1000 ** strpos('KMB', label[-1])) AS BIGINT)
        ELSE try_cast(regexp_replace(label, '\D', '', 'g') AS BIGINT)
    END AS installs_lenient,
    coalesce(try_cast(trunc(try_cast(regexp_extract(trim(label, white_space), '^' || number_form || '$') AS DOUBLE))
        AS BIGINT), 0)
        AS installs_strict
FROM (SELECT *, upper(regexp_replace(trim(installs, white_space), '[,+]', '', 'g')) AS label FROM raw_apps, settings)
