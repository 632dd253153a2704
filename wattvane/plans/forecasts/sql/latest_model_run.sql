WITH files AS (
    SELECT DISTINCT try(decode(msg_key)) AS file_name,
        split_part(file_name, '_', 2) AS model_domain,
        try_strptime(split_part(file_name, '_', 4), '%Y-%m-%dT%H%M%SZ') AT TIME ZONE 'UTC' AS run
    FROM topic_messages
    WHERE topic = 'forecast_urls' AND msg_value IS NOT NULL
),
runs AS (SELECT model_domain, run, count(*) AS n FROM files WHERE run IS NOT NULL GROUP BY ALL)
SELECT model_domain, max(run) AS latest_run, arg_max(n, run) AS n_files, count(*) AS n_runs
FROM runs
GROUP BY ALL
