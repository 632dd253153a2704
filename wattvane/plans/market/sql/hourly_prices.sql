-- The first finite euro price of each area and UTC hour.
SELECT price_area, {{ floor_minutes(instant, 60) }} AS hour_start,
    arg_min(spot_price_eur, seq) AS price
FROM (SELECT *, {{ iso_time(hour_utc) }} AS instant FROM spot_prices)
WHERE instant IS NOT NULL AND isfinite(spot_price_eur)
GROUP BY ALL
