SELECT municipality, obs_date, station_id, {{ distance_km(m, d) }} AS distance_km,
    n_readings, min_temp, max_temp, mean_temp
FROM {{ located(municipalities) }} m, {{ temperature_days }} d
QUALIFY row_number() OVER (PARTITION BY municipality, obs_date ORDER BY distance_km, station_id) = 1
