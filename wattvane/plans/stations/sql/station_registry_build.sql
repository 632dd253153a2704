SELECT station_id, s.lat, s.lon, m.municipality, m.energy_grid,
    cell_lat AS grid_lat, cell_lon AS grid_lon
FROM (SELECT * FROM {{ capable_stations }} WHERE in_box) s
LEFT JOIN {{ nearest_grid_cell }} USING (station_id)
LEFT JOIN {{ located(municipalities) }} m ON true
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY {{ distance_km(s, m) }}, m.municipality
) = 1
