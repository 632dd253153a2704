SELECT station_id, parameter_id, seq, observed, created, reading
FROM observations
WHERE isfinite(reading)
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter_id ORDER BY observed DESC, seq DESC
) = 1
