WITH marks AS (
    SELECT *, {{ floor_minutes(observed, 10) }} + to_minutes(10 * unnest(range(20))) AS mark_time
    FROM {{ adjacent_readings }}
)
SELECT station_id, parameter_id, mark_time,
    CASE WHEN mark_time = observed THEN reading ELSE
        reading + (next_reading - reading)
        * (epoch_us(mark_time) - epoch_us(observed)) / (epoch_us(next_observed) - epoch_us(observed))
    END AS reading,
    mark_time <> observed AS is_filled
FROM marks
WHERE mark_time = observed
    OR (observed < mark_time AND mark_time < next_observed AND next_observed <= observed + to_hours(3))
