SELECT sample_id, temperature, wind, sunshine, rain, price,
    CASE
        WHEN temperature IS NULL THEN 'temperature'
        WHEN wind IS NULL THEN 'wind'
        WHEN sunshine IS NULL THEN 'sunshine'
        WHEN rain IS NULL THEN 'rain'
        WHEN price IS NULL THEN 'price'
    END AS first_bad
FROM {{ training_numbers }}
