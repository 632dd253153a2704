WITH prices AS {{ hourly_prices }},
spreads AS (
    SELECT other.price_area, other.price - base.price AS spread,
        CAST(date_trunc('month', {{ utc_date(hour_start) }}) AS DATE) AS month_start
    FROM prices other JOIN prices base USING (hour_start)
    WHERE base.price_area = 'DK1' AND other.price_area <> 'DK1'
)
SELECT price_area, month_start, count(*) AS n_hours,
    count(*) FILTER (spread = 0) AS n_equal,
    count(*) FILTER (spread > 0) AS n_higher,
    avg(abs(spread)) AS mean_abs_spread, min(spread) AS min_spread, max(spread) AS max_spread
FROM spreads
GROUP BY ALL
