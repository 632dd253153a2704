WITH downloads AS (
    SELECT *, (epoch(valid_time) - epoch(model_run)) / 3600 AS hours_ahead,
        CASE WHEN http_status = 200 AND len(layers) > 0 AND list_contains(range(61), hours_ahead)
            THEN CAST(hours_ahead AS INTEGER)
        END AS step,
        count(DISTINCT step) OVER (PARTITION BY model_domain, model_run ORDER BY download_id)
            AS steps_so_far
    FROM forecast_files
),
runs AS (
    SELECT model_domain, model_run, count(*) AS n_downloads, list(step) AS steps,
        first(fetched_at ORDER BY download_id) FILTER (steps_so_far = 61) AS completed_at
    FROM downloads
    GROUP BY ALL
)
SELECT model_domain, model_run, n_downloads, CAST(list_unique(steps) AS INTEGER) AS n_steps,
    CAST(list_filter(range(61), lambda step: NOT list_contains(steps, step))[1] AS INTEGER)
        AS first_missing_step,
    completed_at
FROM runs
