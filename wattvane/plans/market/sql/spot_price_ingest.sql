SELECT hour_utc, price_area, hour_utc || '_' || price_area AS record_key, hour_dk,
    CAST(spot_price_dkk AS FLOAT) AS spot_price_dkk,
    CAST(spot_price_eur AS FLOAT) AS spot_price_eur
FROM {{ first_price_records }}
WHERE price_area IN ('DK1', 'DK2')
