-- Daily temperature statistics of the stations that have a position.
SELECT station_id, lat, lon, {{ utc_date(observed) }} AS obs_date,
    count(*) AS n_readings,
    min(reading) AS min_temp,
    max(reading) AS max_temp,
    avg(reading) AS mean_temp,
    median(reading) AS median_temp
FROM {{ current_readings }} JOIN {{ located(stations) }} USING (station_id)
WHERE parameter_id = 'temp_dry'
GROUP BY ALL
