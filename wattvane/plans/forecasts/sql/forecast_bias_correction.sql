WITH pairs AS (
    SELECT f.station_id, temp_dry, reading,
        regr_intercept(reading, temp_dry) OVER (PARTITION BY f.station_id) AS intercept,
        regr_slope(reading, temp_dry) OVER (PARTITION BY f.station_id) AS slope
    FROM {{ first_samples(has_temperature) }} f
    JOIN {{ current_readings }} r ON r.station_id = f.station_id AND observed = valid_time
    WHERE parameter_id = 'temp_dry' AND abs(temp_dry - reading) <= 15
)
SELECT station_id, count(*) AS n_pairs, intercept, slope,
    sqrt(avg(pow(temp_dry - reading, 2))) AS rmse_before,
    sqrt(avg(pow(intercept + slope * temp_dry - reading, 2))) AS rmse_after
FROM pairs
GROUP BY station_id, intercept, slope
HAVING n_pairs >= 10 AND count(DISTINCT temp_dry) >= 2
