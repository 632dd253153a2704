-- Each listing's file count, and whether that lets it release its run.
SELECT listing_id, requested_at, model_domain, model_run,
    CASE WHEN json_type(document, '$.numberReturned') IN ('BIGINT', 'UBIGINT')
        THEN CAST(document ->> '$.numberReturned' AS INTEGER) ELSE 0
    END AS n_files,
    n_files = 61 OR (n_files > 0 AND requested_at >= model_run + to_hours(3)) AS qualifies
FROM {{ parsed_bodies(forecast_listings) }}
