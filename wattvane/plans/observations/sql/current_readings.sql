-- Per station, parameter and observed time, the finite reading with the highest seq.
SELECT station_id, parameter_id, observed, reading
FROM observations
WHERE isfinite(reading)
QUALIFY row_number() OVER (PARTITION BY station_id, parameter_id, observed ORDER BY seq DESC) = 1
