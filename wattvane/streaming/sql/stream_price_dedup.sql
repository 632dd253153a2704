SELECT hour_utc, price_area, hour_utc || '_' || price_area AS record_key, seq, hour_dk,
    spot_price_dkk, spot_price_eur
FROM spot_prices
QUALIFY row_number() OVER (PARTITION BY hour_utc, price_area ORDER BY seq) = 1
