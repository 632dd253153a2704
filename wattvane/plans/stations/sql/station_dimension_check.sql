SELECT station_id,
    m.municipality IS NOT NULL AS municipality_known,
    m.energy_grid = s.energy_grid AS zone_agrees,
    CASE
        WHEN grid_lat IS NULL OR grid_lon IS NULL THEN 'unset'
        WHEN c.lat IS NOT NULL THEN 'found'
        ELSE 'off_grid'
    END AS grid_point,
    if(grid_point = 'unset', NULL, count(*) OVER (PARTITION BY grid_lat, grid_lon)) AS n_sharing
FROM stations s
LEFT JOIN municipalities m ON m.municipality = s.municipality
LEFT JOIN {{ distinct_cells }} c ON c.lat = grid_lat AND c.lon = grid_lon
