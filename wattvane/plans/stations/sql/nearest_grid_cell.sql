SELECT station_id, c.lat AS cell_lat, c.lon AS cell_lon, {{ distance_km(s, c) }} AS distance_km,
    coalesce(grid_lat = c.lat AND grid_lon = c.lon, false) AS is_stored
FROM {{ located(stations) }} s,
    (SELECT * FROM {{ distinct_cells }} WHERE lon BETWEEN 7 AND 16 AND lat BETWEEN 54 AND 58) c
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, c.lat, c.lon) = 1
