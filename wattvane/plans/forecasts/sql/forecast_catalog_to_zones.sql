WITH released AS {{ released_files }}
SELECT energy_grid, model_run, valid_time, count(*) AS n_stations,
    avg(temp_dry) AS temp_dry, avg(wind_speed) AS wind_speed
FROM {{ first_samples(has_temperature_and_wind AND file_name IN (SELECT file_name FROM released)) }}
GROUP BY ALL
