SELECT hour_utc, price_area, hour_dk, spot_price_dkk, spot_price_eur, 'stored' AS origin
FROM spot_prices
UNION ALL
SELECT hour_utc, price_area, hour_dk, spot_price_dkk, spot_price_eur, 'fetched'
FROM {{ first_price_records }} ANTI JOIN spot_prices USING (hour_utc, price_area)
