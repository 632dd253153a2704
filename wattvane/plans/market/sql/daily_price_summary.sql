WITH hours AS (
    SELECT *, hour_start AT TIME ZONE 'Europe/Copenhagen' AS clock, CAST(clock AS DATE) AS local_date
    FROM {{ hourly_prices }}
)
SELECT price_area, local_date, count(*) AS n_hours,
    n_hours * 3600 = epoch(CAST(local_date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen')
        - epoch(CAST(local_date AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen') AS is_complete,
    avg(price) AS base_price,
    avg(price) FILTER (hour(clock) BETWEEN 8 AND 19) AS peak_price,
    min(price) AS min_price,
    max(price) AS max_price,
    first(hour_start ORDER BY price, hour_start) AS cheapest_hour
FROM hours
GROUP BY price_area, local_date
