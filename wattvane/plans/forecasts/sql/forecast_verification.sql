WITH errors AS (
    SELECT energy_grid, parameter_id,
        CAST(floor((epoch(valid_time) - epoch(model_run)) / 3600) AS INTEGER) AS lead_hours,
        if(parameter_id = 'temp_dry', temp_dry, wind_speed) - reading AS miss
    FROM {{ first_samples(has_temperature_and_wind) }} f
    JOIN {{ current_readings }} r ON r.station_id = f.station_id AND observed = valid_time
    WHERE parameter_id IN ('temp_dry', 'wind_speed')
)
SELECT energy_grid, parameter_id, lead_hours, count(*) AS n_pairs,
    round(avg(miss), 9) AS bias,
    round(avg(abs(miss)), 9) AS mae,
    round(sqrt(avg(miss * miss)), 9) AS rmse
FROM errors
GROUP BY ALL
