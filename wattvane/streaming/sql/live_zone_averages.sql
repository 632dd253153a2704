SELECT polled_at, energy_grid, energy_grid || '_' || {{ iso_text(polled_at) }} AS record_key,
    count(*) AS n_stations, avg(temp_dry) AS temp_dry, avg(cloud_cover) AS cloud_cover,
    avg(humidity) AS humidity, avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed
FROM {{ poll_values }} JOIN stations USING (station_id)
GROUP BY ALL
