SELECT price_area, hour_start + to_hours(1) AS gap_start,
    lead(hour_start) OVER (PARTITION BY price_area ORDER BY hour_start) AS gap_end,
    CAST((epoch(gap_end) - epoch(gap_start)) / 3600 AS BIGINT) AS n_hours
FROM {{ hourly_prices }}
QUALIFY n_hours > 0
