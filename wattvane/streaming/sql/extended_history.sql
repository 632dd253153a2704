-- The observations and the polled readings that they lack, with each row's place in that order.
WITH features AS (
    SELECT reply_id, item_pos,
        {{ json_string(item, '$.properties.stationId') }} AS station_id,
        {{ json_string(item, '$.properties.parameterId') }} AS parameter_id,
        item ->> '$.properties.observed' AS observed_text,
        item ->> '$.properties.created' AS created_text,
        {{ json_number(item, '$.properties.value') }} AS reading
    FROM {{ body_items(observation_replies, '$.features') }}
),
typed AS (
    SELECT *, {{ iso_time(observed_text) }} AS observed, {{ iso_time(created_text) }} AS created
    FROM features
),
polled AS (
    SELECT min([1, reply_id, item_pos]) AS place, station_id, parameter_id, observed, created, reading
    FROM typed t
    WHERE station_id IS NOT NULL AND parameter_id IS NOT NULL
        AND observed IS NOT NULL AND created IS NOT NULL
        AND NOT EXISTS (
            SELECT 1 FROM observations o
            WHERE o.station_id = t.station_id AND o.parameter_id = t.parameter_id
                AND o.observed = t.observed AND o.created = t.created
                AND o.reading IS NOT DISTINCT FROM t.reading
        )
    GROUP BY ALL
)
SELECT [0, seq, 0] AS place, * EXCLUDE (seq), 'stored' AS origin FROM observations
UNION ALL
SELECT *, 'polled' FROM polled
