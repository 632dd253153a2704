WITH cells AS (
    SELECT * FROM {{ grid_cells }}
    WHERE isfinite(lat) AND isfinite(lon) AND isfinite(kelvin) AND isfinite(wind_speed)
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, valid_time, model_run ORDER BY download_id, cell_pos
    ) = 1
),
owners AS (
    SELECT c.lat, c.lon, municipality, energy_grid
    FROM (SELECT DISTINCT lat, lon FROM cells) c, {{ located(municipalities) }} m
    QUALIFY row_number() OVER (
        PARTITION BY c.lat, c.lon ORDER BY {{ distance_km(c, m) }}, municipality
    ) = 1
)
SELECT municipality, model_run, valid_time, energy_grid, count(*) AS n_cells,
    avg(kelvin) - 273.15e0 AS temp_dry,
    avg(cells.wind_speed) AS wind_speed,
    max(cells.wind_speed) AS max_wind_speed
FROM cells JOIN owners USING (lat, lon)
GROUP BY ALL
