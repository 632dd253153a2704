SELECT energy_grid, model_run, valid_time,
    count(*) AS n_stations, avg(temp_dry) AS temp_dry, avg(cloud_cover) AS cloud_cover,
    avg(humidity) AS humidity, avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed
FROM {{ first_samples(has_all) }}
GROUP BY ALL
