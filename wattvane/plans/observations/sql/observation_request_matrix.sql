WITH requests AS (
    SELECT polled_at, station_id,
        unnest(['temp_dry', 'cloud_cover', 'humidity', 'wind_dir', 'wind_speed']) AS parameter_id
    FROM (SELECT DISTINCT polled_at FROM observation_replies), stations
)
SELECT polled_at, station_id, parameter_id,
    'period=latest&parameterId=' || parameter_id || '&stationId=' || station_id AS query_text,
    count(reply_id) AS n_replies,
    CASE
        WHEN bool_or(json_array_length(document, '$.features') > 0) THEN 'answered'
        WHEN bool_or(json_type(document, '$.features') = 'ARRAY') THEN 'empty'
        WHEN count(reply_id) > 0 THEN 'failed'
        ELSE 'unsent'
    END AS outcome
FROM requests
LEFT JOIN {{ parsed_bodies(observation_replies) }} USING (polled_at, station_id, parameter_id)
GROUP BY polled_at, station_id, parameter_id
