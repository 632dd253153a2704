-- Per station and download, the values of the first cell at the station's grid point.
SELECT station_id, municipality, energy_grid, grid_lat, grid_lon, c.* EXCLUDE (lat, lon),
    kelvin - 273.15e0 AS temp_dry,
    low + medium * (1 - low / 100) AS below_high,
    below_high + high * (1 - below_high / 100) AS cloud_cover,
    isfinite(kelvin) AS has_temperature,
    has_temperature AND isfinite(wind_speed) AS has_temperature_and_wind,
    has_temperature_and_wind AND isfinite(humidity) AND isfinite(wind_dir)
        AND isfinite(low) AND isfinite(medium) AND isfinite(high) AS has_all
FROM stations JOIN {{ grid_cells }} c ON c.lat = grid_lat AND c.lon = grid_lon
QUALIFY row_number() OVER (PARTITION BY station_id, download_id ORDER BY cell_pos) = 1
