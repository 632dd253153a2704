SELECT w.price_area, parameter_id,
    CAST((epoch(p.hour_start) - epoch(w.hour_start)) / 3600 AS INTEGER) AS lag_hours,
    count(*) AS n_pairs,
    CASE WHEN count(DISTINCT reading) > 1 AND count(DISTINCT price) > 1
        THEN corr(reading, price)
    END AS correlation
FROM {{ area_weather }} w
JOIN {{ hourly_prices }} p ON p.price_area = w.price_area
    AND p.hour_start BETWEEN w.hour_start AND w.hour_start + to_hours(24)
WHERE parameter_id IN ('temp_dry', 'wind_speed', 'cloud_cover', 'humidity')
GROUP BY ALL
HAVING n_pairs >= 3
