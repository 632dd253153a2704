WITH listed AS (
    SELECT DISTINCT model_domain, model_run, item ->> '$.id' AS file_name, true AS is_listed
    FROM {{ body_items(forecast_listings, '$.features') }}
    WHERE file_name IS NOT NULL
),
tried AS (
    SELECT model_domain, model_run, file_name,
        coalesce(bool_or(http_status = 200 AND len(layers) > 0), false) AS received
    FROM forecast_files
    GROUP BY ALL
),
runs AS (
    SELECT model_domain, model_run FROM forecast_listings
    UNION
    SELECT model_domain, model_run FROM forecast_files
)
SELECT model_domain, model_run,
    count(is_listed) AS n_listed,
    count(is_listed) FILTER (received) AS n_received,
    count(is_listed) FILTER (NOT received) AS n_failed,
    count(is_listed) FILTER (received IS NULL) AS n_waiting,
    count(received) FILTER (is_listed IS NULL) AS n_unlisted
FROM runs
LEFT JOIN (SELECT * FROM listed FULL JOIN tried USING (model_domain, model_run, file_name))
    USING (model_domain, model_run)
GROUP BY ALL
