-- One row per feature of the sound observation replies.
SELECT polled_at, reply_id, item_pos AS feature_pos,
    item ->> '$.properties.stationId' AS station_id,
    item ->> '$.properties.parameterId' AS parameter_id,
    {{ json_number(item, '$.properties.value') }} AS reading,
    item ->> '$.properties.observed' AS observed,
    item ->> '$.properties.created' AS created,
    {{ json_number(item, '$.geometry.coordinates[1]') }} AS lat,
    {{ json_number(item, '$.geometry.coordinates[0]') }} AS lon
FROM {{ body_items(observation_replies, '$.features') }}
