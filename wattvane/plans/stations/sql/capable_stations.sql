SELECT station_id, lat, lon,
    CAST(list_unique(parameter_ids) AS INTEGER) AS n_parameters,
    lon BETWEEN 7 AND 16 AND lat BETWEEN 54 AND 58 AS in_box
FROM stations
WHERE list_has_all(parameter_ids, ['temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed'])
