-- Per zone and time $2, the mean of each measure over the station values in $1.
SELECT energy_grid, $2,
    count(DISTINCT station_id) AS n_stations,
    avg(reading) FILTER (parameter_id = 'temp_dry') AS temp_dry,
    avg(reading) FILTER (parameter_id = 'cloud_cover') AS cloud_cover,
    avg(reading) FILTER (parameter_id = 'humidity') AS humidity,
    avg(reading) FILTER (parameter_id = 'wind_dir') AS wind_dir,
    avg(reading) FILTER (parameter_id = 'wind_speed') AS wind_speed
FROM $1 JOIN stations USING (station_id)
WHERE parameter_id IN ('temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed')
GROUP BY ALL
