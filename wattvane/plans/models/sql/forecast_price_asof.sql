SELECT energy_grid, valid_time, count(*) AS n_stations, max(model_run) AS newest_run,
    avg(temp_dry) AS temp_dry, avg(wind_speed) AS wind_speed, price
FROM {{ newest_samples(fetched_at <= valid_time - to_hours(12)) }}
LEFT JOIN {{ hourly_prices }} ON price_area = energy_grid AND hour_start = valid_time
GROUP BY ALL
