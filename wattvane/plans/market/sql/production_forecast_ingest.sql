SELECT * EXCLUDE (page_id, record_pos)
FROM {{ production_records }}
WHERE minutes5_dk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY minutes5_utc, price_area, forecast_type ORDER BY page_id, record_pos
) = 1
