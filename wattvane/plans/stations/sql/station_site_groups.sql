WITH RECURSIVE links AS (
    SELECT a.station_id AS here, b.station_id AS there
    FROM {{ located(stations) }} a, {{ located(stations) }} b
    WHERE {{ distance_km(a, b) }} <= 0.3
),
reach AS (
    SELECT station_id, station_id AS reached FROM stations
    UNION
    SELECT station_id, there FROM reach JOIN links ON here = reached
)
SELECT reach.station_id, min(reached) AS site_id, count(*) AS n_stations,
    count(DISTINCT energy_grid) AS n_zones
FROM reach JOIN stations ON stations.station_id = reached
GROUP BY ALL
