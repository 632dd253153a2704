-- Temperature and wind speed readings, each with the ones just before and after it.
SELECT *,
    lag(observed) OVER series AS previous_observed, lag(reading) OVER series AS previous_reading,
    lead(observed) OVER series AS next_observed, lead(reading) OVER series AS next_reading
FROM {{ current_readings }}
WHERE parameter_id IN ('temp_dry', 'wind_speed')
WINDOW series AS (PARTITION BY station_id, parameter_id ORDER BY observed)
