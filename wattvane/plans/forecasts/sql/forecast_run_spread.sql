WITH speeds AS (
    SELECT * FROM {{ grid_cells }}
    WHERE isfinite(lat) AND isfinite(lon) AND isfinite(wind_speed)
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, valid_time, model_run ORDER BY download_id, cell_pos
    ) = 1
)
SELECT lat, lon, valid_time, count(*) AS n_runs,
    avg(wind_speed) AS mean_speed, min(wind_speed) AS min_speed, max(wind_speed) AS max_speed,
    list(wind_speed ORDER BY model_run DESC)[1] AS latest_speed,
    list(wind_speed ORDER BY model_run DESC)[2] AS previous_speed
FROM speeds
GROUP BY lat, lon, valid_time
HAVING n_runs >= 2
