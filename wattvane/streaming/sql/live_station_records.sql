SELECT polled_at, station_id, station_id || '_' || observed AS record_key,
    municipality, energy_grid, lat, lon, observed, created,
    temp_dry, cloud_cover, humidity, wind_dir, wind_speed
FROM (SELECT * FROM {{ poll_values }} WHERE COLUMNS(*) IS NOT NULL)
JOIN stations USING (station_id)
