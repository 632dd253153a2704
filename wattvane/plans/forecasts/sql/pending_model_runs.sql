WITH clock AS (
    SELECT TIMESTAMPTZ '2024-10-26 17:30:00+00' AS present,
        {{ floor_minutes(present, 180) }} AS current_run
),
runs AS (
    SELECT model_domain, present, current_run, unnest(generate_series(
        coalesce(latest_run, current_run - to_hours(48)) + to_hours(3), current_run, to_hours(3)
    )) AS model_run
    FROM {{ latest_model_run }}
    FULL JOIN (SELECT DISTINCT model_domain FROM forecast_listings) USING (model_domain), clock
)
SELECT model_domain, model_run, model_run = current_run AS is_current
FROM runs
WHERE model_run >= present - to_hours(48)
