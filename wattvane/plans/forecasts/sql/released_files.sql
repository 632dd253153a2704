-- The first complete feature of each file in the listing that released its run.
SELECT model_domain, model_run, item ->> '$.id' AS file_name, listing_id,
    item ->> '$.asset.data.href' AS url,
    item ->> '$.properties.created' AS created,
    item ->> '$.properties.datetime' AS valid_time
FROM {{ body_items(forecast_listings, '$.features') }}
WHERE listing_id IN (
        SELECT min(listing_id) FROM {{ counted_listings }}
        WHERE qualifies GROUP BY model_domain, model_run
    )
    AND file_name IS NOT NULL AND url IS NOT NULL AND created IS NOT NULL AND valid_time IS NOT NULL
    AND (item ->> '$.bbox') IS NOT NULL AND (item ->> '$.properties.modelRun') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, file_name ORDER BY item_pos) = 1
