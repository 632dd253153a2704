-- The first valid price record of each hour and area.
SELECT * FROM {{ price_records }}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY hour_utc, price_area ORDER BY page_id, record_pos) = 1
