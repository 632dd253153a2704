SELECT model_domain, model_run,
    CASE
        WHEN n_files = 61 THEN 'complete'
        WHEN qualifies THEN 'released_as_is'
        WHEN n_files > 0 THEN 'held'
        ELSE 'unavailable'
    END AS outcome,
    n_files,
    row_number() OVER (PARTITION BY model_domain, model_run ORDER BY listing_id) AS n_tries,
    requested_at AS decided_at
FROM {{ counted_listings }}
QUALIFY row_number() OVER (
    PARTITION BY model_domain, model_run
    ORDER BY qualifies DESC, if(qualifies, listing_id, -listing_id)
) = 1
