WITH errors AS (
    SELECT price_area, forecast_type, {{ utc_date(step_start) }} AS forecast_date,
        unnest(['day_ahead', '5_hour', '1_hour']) AS horizon,
        unnest([forecast_day_ahead, forecast_5_hour, forecast_1_hour]) - forecast_current AS miss
    FROM {{ production_steps }}
)
SELECT price_area, forecast_type, forecast_date, horizon, count(*) AS n_pairs,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
