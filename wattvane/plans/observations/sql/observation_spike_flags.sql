SELECT station_id, parameter_id, observed, reading, previous_reading, next_reading
FROM {{ adjacent_readings }}
WHERE previous_observed >= observed - to_hours(2)
    AND next_observed <= observed + to_hours(2)
    AND ((reading - previous_reading > 15 AND reading - next_reading > 15)
        OR (previous_reading - reading > 15 AND next_reading - reading > 15))
