-- Per poll and station, the times of its first feature and the last value of each measure.
SELECT polled_at, station_id,
    first(observed ORDER BY arrival) AS observed,
    first(created ORDER BY arrival) AS created,
    last(reading ORDER BY arrival) FILTER (parameter_id = 'temp_dry') AS temp_dry,
    last(reading ORDER BY arrival) FILTER (parameter_id = 'cloud_cover') AS cloud_cover,
    last(reading ORDER BY arrival) FILTER (parameter_id = 'humidity') AS humidity,
    last(reading ORDER BY arrival) FILTER (parameter_id = 'wind_dir') AS wind_dir,
    last(reading ORDER BY arrival) FILTER (parameter_id = 'wind_speed') AS wind_speed
FROM (SELECT *, [reply_id, feature_pos] AS arrival FROM {{ reply_features }})
WHERE station_id IS NOT NULL
GROUP BY polled_at, station_id
