SELECT s.price_area, forecast_type, {{ utc_date(step_start) }} AS production_date,
    count(*) AS n_steps,
    sum(forecast_current / 12) AS energy_mwh,
    sum(forecast_current / 12 * price) AS revenue_eur,
    revenue_eur / nullif(energy_mwh, 0) AS capture_price
FROM {{ production_steps }} s
JOIN {{ hourly_prices }} p
    ON p.price_area = s.price_area AND hour_start = {{ floor_minutes(step_start, 60) }}
WHERE forecast_current IS NOT NULL
GROUP BY s.price_area, forecast_type, production_date
