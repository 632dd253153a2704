SELECT price_area, hour_start, price,
    count(price) OVER history AS n_history,
    CASE WHEN min(price) OVER history = max(price) OVER history
        THEN min(price) OVER history ELSE avg(price) OVER history
    END AS week_mean,
    stddev_samp(price) OVER history AS week_stddev,
    max(price) OVER (area RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS price_day_before,
    n_history >= 24 AND abs(price - week_mean) > 3 * week_stddev AS is_spike
FROM {{ hourly_prices }}
WINDOW area AS (PARTITION BY price_area ORDER BY epoch(hour_start) / 3600),
    history AS (area RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
