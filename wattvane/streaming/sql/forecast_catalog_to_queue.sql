WITH features AS (
    SELECT listing_id, item_pos, item,
        {{ json_string(item, '$.id') }} AS file_name,
        {{ json_string(item, '$.asset.data.href') }} AS url,
        {{ json_string(item, '$.properties.created') }} AS created,
        {{ json_string(item, '$.properties.datetime') }} AS valid_time,
        {{ json_string(item, '$.properties.modelRun') }} AS run_text
    FROM {{ body_items(forecast_listings, '$.features') }}
    WHERE listing_id IN (
        SELECT min(listing_id) FROM {{ counted_listings }}
        WHERE qualifies GROUP BY model_domain, model_run
    )
)
SELECT file_name, url, created, valid_time, run_text AS model_run,
    {{ json_number(item, '$.bbox[0]') }} AS west,
    {{ json_number(item, '$.bbox[1]') }} AS south,
    {{ json_number(item, '$.bbox[2]') }} AS east,
    {{ json_number(item, '$.bbox[3]') }} AS north
FROM features
WHERE (file_name || url || created || valid_time || run_text) IS NOT NULL
    AND regexp_full_match(CAST(item -> '$.bbox' AS VARCHAR), '\[[-+.,0-9eE]*\]')
    AND file_name NOT IN (SELECT file_name FROM forecast_files WHERE http_status IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY listing_id, item_pos) = 1
