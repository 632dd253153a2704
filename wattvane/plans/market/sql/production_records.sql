-- The records on the sound production pages that have all their key fields.
SELECT page_id, item_pos AS record_pos,
    {{ json_string(item, '$.Minutes5UTC') }} AS minutes5_utc,
    {{ json_string(item, '$.PriceArea') }} AS price_area,
    {{ json_string(item, '$.ForecastType') }} AS forecast_type,
    minutes5_utc || '_' || price_area || '_' || forecast_type AS record_key,
    {{ json_string(item, '$.Minutes5DK') }} AS minutes5_dk,
    {{ json_number(item, '$.ForecastDayAhead') }} AS forecast_day_ahead,
    {{ json_number(item, '$.Forecast5Hour') }} AS forecast_5_hour,
    {{ json_number(item, '$.Forecast1Hour') }} AS forecast_1_hour,
    {{ json_number(item, '$.ForecastCurrent') }} AS forecast_current,
    {{ json_string(item, '$.TimestampUTC') }} AS timestamp_utc,
    {{ json_string(item, '$.TimestampDK') }} AS timestamp_dk
FROM {{ body_items(market_pages, '$.records') }}
WHERE dataset = 'production' AND record_key IS NOT NULL
