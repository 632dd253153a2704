SELECT polled_at, station_id,
    if(energy_grid IS NULL, 'unknown_station', 'missing_fields') AS reason,
    concat_ws(',',
        if(cloud_cover IS NULL, 'cloud_cover', NULL),
        if(created IS NULL, 'created', NULL),
        if(humidity IS NULL, 'humidity', NULL),
        if(observed IS NULL, 'observed', NULL),
        if(temp_dry IS NULL, 'temp_dry', NULL),
        if(wind_dir IS NULL, 'wind_dir', NULL),
        if(wind_speed IS NULL, 'wind_speed', NULL)
    ) AS missing_fields
FROM {{ poll_values }} LEFT JOIN stations USING (station_id)
WHERE energy_grid IS NULL OR missing_fields <> ''
