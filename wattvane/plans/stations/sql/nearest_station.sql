SELECT m.municipality, m.energy_grid, s.station_id, s.lat AS station_lat, s.lon AS station_lon,
    {{ distance_km(m, s) }} AS distance_km
FROM {{ located(municipalities) }} m, {{ located(stations) }} s
QUALIFY row_number() OVER (PARTITION BY m.municipality ORDER BY distance_km, s.station_id) = 1
