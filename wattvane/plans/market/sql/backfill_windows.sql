WITH numbered AS (
    SELECT price_area, CAST(unnest(range(1249)) AS INTEGER) AS window_no,
        (SELECT {{ floor_minutes(max(received_at), 1) }} FROM spot_prices) AS present
    FROM (SELECT DISTINCT price_area FROM spot_prices)
),
planned AS (
    SELECT price_area, window_no,
        present - to_hours(if(window_no = 1248, 2, 168 * (window_no + 1))) AS opens,
        present - to_hours(if(window_no = 1248, 0, 168 * window_no)) AS closes
    FROM numbered
),
held AS (SELECT DISTINCT price_area, {{ iso_time(hour_utc) }} AS instant FROM spot_prices)
SELECT planned.price_area, window_no,
    strftime(opens AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M') AS window_start,
    strftime(closes AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M') AS window_end,
    count(instant) AS n_stored
FROM planned
LEFT JOIN held ON held.price_area = planned.price_area AND instant >= opens AND instant < closes
GROUP BY ALL
