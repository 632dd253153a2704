SELECT DISTINCT seq, station_id, energy_grid, observed, reading AS wind_speed, price
FROM observations
JOIN stations USING (station_id)
JOIN {{ hourly_prices }}
    ON price_area = energy_grid AND hour_start = {{ floor_minutes(observed, 60) }}
WHERE parameter_id = 'wind_speed' AND isfinite(reading)
