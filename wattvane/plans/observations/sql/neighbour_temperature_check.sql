WITH days AS {{ temperature_days }},
members AS (SELECT DISTINCT station_id, lat, lon FROM days),
links AS (
    SELECT a.station_id, b.station_id AS neighbour
    FROM members a JOIN members b ON a.station_id <> b.station_id
    QUALIFY row_number() OVER (
        PARTITION BY a.station_id ORDER BY {{ distance_km(a, b) }}, b.station_id
    ) <= 3
)
SELECT own.station_id, own.obs_date, own.median_temp,
    count(other.median_temp) AS n_neighbours,
    avg(other.median_temp) AS neighbour_temp
FROM days own
LEFT JOIN links ON links.station_id = own.station_id
LEFT JOIN days other ON other.station_id = links.neighbour AND other.obs_date = own.obs_date
GROUP BY ALL
