-- Each zone's mean of the latest readings that were known at each poll, where it has all four.
WITH known AS (
    SELECT polled_at, energy_grid, parameter_id, reading
    FROM (SELECT DISTINCT polled_at FROM observation_replies)
    JOIN {{ extended_history }} ON observed <= polled_at AND created <= polled_at
    JOIN stations USING (station_id)
    WHERE isfinite(reading)
    QUALIFY row_number() OVER (
        PARTITION BY polled_at, station_id, parameter_id ORDER BY observed DESC, place DESC
    ) = 1
)
SELECT polled_at, energy_grid,
    avg(reading) FILTER (parameter_id = 'temp_dry') AS temperature,
    avg(reading) FILTER (parameter_id = 'wind_speed') AS wind,
    avg(reading) FILTER (parameter_id = 'sunshine') AS sunshine,
    avg(reading) FILTER (parameter_id = 'rain') AS rain
FROM known
GROUP BY polled_at, energy_grid
HAVING temperature + wind + sunshine + rain IS NOT NULL
