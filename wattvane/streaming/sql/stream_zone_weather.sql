WITH counting AS (
    SELECT *, {{ floor_minutes(observed, 10) }} AS window_start
    FROM observations
    QUALIFY isfinite(reading) AND row_number() OVER (
        PARTITION BY station_id, window_start, parameter_id ORDER BY seq DESC
    ) = 1
)
SELECT * FROM {{ zone_measures(counting, window_start) }}
