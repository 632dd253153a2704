-- Per station, parameter and UTC hour, the finite reading that was observed last.
SELECT station_id, parameter_id, {{ floor_minutes(observed, 60) }} AS hour_start, reading
FROM observations
WHERE isfinite(reading)
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter_id, hour_start ORDER BY observed DESC, seq DESC
) = 1
