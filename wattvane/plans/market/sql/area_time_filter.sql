SELECT seq, {{ iso_time(hour_utc) }} AS hour_start, hour_dk, price_area,
    spot_price_dkk, spot_price_eur
FROM spot_prices
WHERE price_area IN ('DK1', 'DK2')
    AND hour_start >= TIMESTAMPTZ '2024-10-21 00:00:00+00'
    AND hour_start < TIMESTAMPTZ '2024-10-28 00:00:00+00'
