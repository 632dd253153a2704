WITH judged AS (
    SELECT *, {{ iso_time(hour_utc) }} AS instant,
        {{ iso_time(hour_dk) }} AT TIME ZONE 'UTC' AS stated_clock,
        count(DISTINCT spot_price_eur) FILTER (isfinite(spot_price_eur))
            OVER (PARTITION BY price_area, instant) AS n_prices
    FROM spot_prices
)
SELECT price_area, count(*) AS n_rows,
    count(*) FILTER (instant IS NULL) AS n_unreadable,
    count(*) FILTER (NOT (isfinite(spot_price_dkk) AND isfinite(spot_price_eur))) AS n_not_finite,
    count(instant) FILTER (stated_clock IS DISTINCT FROM instant AT TIME ZONE 'Europe/Copenhagen')
        AS n_wrong_local_hour,
    count(DISTINCT instant) AS n_hours,
    count(DISTINCT instant) FILTER (n_prices > 1) AS n_revised_hours
FROM judged
GROUP BY ALL
