-- The last production record of each area, type and readable instant.
SELECT *, {{ iso_time(minutes5_utc) }} AS step_start
FROM {{ production_records }}
WHERE step_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY price_area, forecast_type, step_start ORDER BY page_id DESC, record_pos DESC
) = 1
