-- One row per received file and cell, with the needed layers side by side.
SELECT download_id, file_name, model_run, valid_time, created, fetched_at,
    generate_subscripts(lats, 1) - 1 AS cell_pos, unnest(lats) AS lat, unnest(lons) AS lon,
    unnest({{ first_layer('2 metre temperature') }}) AS kelvin,
    unnest({{ first_layer('2 metre specific humidity') }}) AS humidity,
    unnest({{ first_layer('10 metre wind direction') }}) AS wind_dir,
    unnest({{ first_layer('10 metre wind speed') }}) AS wind_speed,
    unnest({{ first_layer('Low cloud cover') }}) AS low,
    unnest({{ first_layer('Medium cloud cover') }}) AS medium,
    unnest({{ first_layer('High cloud cover') }}) AS high
FROM forecast_files
WHERE http_status = 200
