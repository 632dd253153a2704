WITH vectors AS (
    SELECT energy_grid, hour_start, count(*) AS n_stations,
        avg(sin(radians(reading))) AS east,
        avg(cos(radians(reading))) AS north,
        round(sqrt(east * east + north * north), 6) AS steadiness
    FROM {{ station_hours }} JOIN stations USING (station_id)
    WHERE parameter_id = 'wind_dir'
    GROUP BY energy_grid, hour_start
)
SELECT energy_grid, hour_start, n_stations,
    if(steadiness > 0, round((degrees(atan2(east, north)) + 360) % 360, 3) % 360, NULL) AS wind_dir,
    steadiness
FROM vectors
