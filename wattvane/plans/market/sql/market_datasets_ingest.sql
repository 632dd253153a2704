WITH accepted AS (
    SELECT 'prices' AS dataset, hour_utc || '_' || price_area AS record_key, page_id, record_pos
    FROM {{ price_records }}
    WHERE is_valid AND price_area IN ('DK1', 'DK2')
    UNION ALL
    SELECT 'production', record_key, page_id, record_pos
    FROM {{ production_records }}
    WHERE minutes5_dk IS NOT NULL
)
SELECT * FROM accepted
QUALIFY row_number() OVER (PARTITION BY dataset, record_key ORDER BY page_id, record_pos) = 1
