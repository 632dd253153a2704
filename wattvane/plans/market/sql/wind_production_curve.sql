WITH power AS (
    SELECT price_area, forecast_type, {{ floor_minutes(step_start, 60) }} AS hour_start,
        avg(forecast_current) AS mw
    FROM {{ production_steps }}
    WHERE forecast_type IN ('Onshore Wind', 'Offshore Wind') AND forecast_current IS NOT NULL
    GROUP BY ALL
),
wind AS (
    SELECT energy_grid AS price_area, hour_start,
        CAST(floor(round(avg(reading), 6)) AS BIGINT) AS wind_class
    FROM {{ station_hours }} JOIN stations USING (station_id)
    WHERE parameter_id = 'wind_speed'
    GROUP BY ALL
)
SELECT price_area, forecast_type, wind_class,
    count(*) AS n_hours, avg(mw) AS mean_mw, min(mw) AS min_mw, max(mw) AS max_mw
FROM power JOIN wind USING (price_area, hour_start)
GROUP BY ALL
