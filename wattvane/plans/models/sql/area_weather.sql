-- Per area, UTC hour and parameter, the mean over the stations of its zone.
SELECT energy_grid AS price_area, hour_start, parameter_id, avg(reading) AS reading
FROM {{ station_hours }} JOIN stations USING (station_id)
GROUP BY ALL
