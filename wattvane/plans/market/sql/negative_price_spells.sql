WITH hours AS (
    SELECT *, epoch(hour_start) / 3600
        - row_number() OVER (PARTITION BY price_area ORDER BY hour_start) AS spell
    FROM {{ hourly_prices }}
    WHERE price < 0
)
SELECT price_area, min(hour_start) AS spell_start, max(hour_start) + to_hours(1) AS spell_end,
    count(*) AS n_hours, min(price) AS min_price, avg(price) AS mean_price
FROM hours
GROUP BY price_area, spell
