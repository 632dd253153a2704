WITH offers AS (
    SELECT *, {{ floor_minutes(observed, 10) }} + to_minutes(10 * unnest(range(14))) AS polled_at
    FROM observations
    WHERE isfinite(reading)
        AND parameter_id IN ('temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed')
),
visible AS (
    SELECT * FROM offers
    WHERE created <= polled_at AND observed <= polled_at AND polled_at < observed + to_hours(2)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, polled_at, parameter_id ORDER BY observed DESC, seq DESC
    ) = 1
)
SELECT station_id, polled_at, max(observed) AS newest_observed,
    max(reading) FILTER (parameter_id = 'temp_dry') AS temp_dry,
    max(reading) FILTER (parameter_id = 'cloud_cover') AS cloud_cover,
    max(reading) FILTER (parameter_id = 'humidity') AS humidity,
    max(reading) FILTER (parameter_id = 'wind_dir') AS wind_dir,
    max(reading) FILTER (parameter_id = 'wind_speed') AS wind_speed
FROM visible
GROUP BY ALL
