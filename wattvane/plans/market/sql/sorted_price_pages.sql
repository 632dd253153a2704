SELECT seq,
    row_number() OVER (ORDER BY hour_start DESC NULLS LAST, price_area, seq) - 1 AS row_pos,
    row_pos // 10000 * 10000 AS page_offset,
    hour_start, price_area, spot_price_eur
FROM (SELECT *, {{ iso_time(hour_utc) }} AS hour_start FROM spot_prices)
