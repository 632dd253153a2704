SELECT obs_date, parameter_id,
    CASE grouping(energy_grid, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'zone' ELSE 'all' END
        AS grain,
    energy_grid, station_id,
    count(DISTINCT station_id) AS n_stations,
    count(*) AS n_readings,
    min(reading) AS min_reading,
    max(reading) AS max_reading,
    avg(reading) AS mean_reading
FROM (SELECT *, {{ utc_date(observed) }} AS obs_date FROM {{ current_readings }})
JOIN stations USING (station_id)
GROUP BY obs_date, parameter_id, ROLLUP (energy_grid, station_id)
