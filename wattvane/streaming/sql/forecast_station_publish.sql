SELECT station_id, model_run, valid_time, download_id, created, municipality, energy_grid,
    grid_lat, grid_lon, temp_dry, cloud_cover, humidity, wind_dir, wind_speed
FROM {{ first_samples(has_all) }}
