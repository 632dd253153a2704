SELECT price_area, hour_start,
    max(reading) FILTER (parameter_id = 'temp_dry') AS temperature,
    max(reading) FILTER (parameter_id = 'wind_speed') AS wind,
    max(reading) FILTER (parameter_id = 'sunshine') AS sunshine,
    max(reading) FILTER (parameter_id = 'rain') AS rain,
    price
FROM {{ area_weather }} JOIN {{ hourly_prices }} USING (price_area, hour_start)
WHERE parameter_id IN ('temp_dry', 'wind_speed', 'sunshine', 'rain')
GROUP BY ALL
