SELECT station_id, valid_time, model_run, download_id, temp_dry, wind_speed
FROM {{ newest_samples(true) }}
