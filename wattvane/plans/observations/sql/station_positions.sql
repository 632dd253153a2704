WITH reported AS (
    SELECT station_id,
        last(lat ORDER BY reply_id, feature_pos) AS lat,
        last(lon ORDER BY reply_id, feature_pos) AS lon,
        count(DISTINCT (lat, lon)) AS n_positions
    FROM {{ reply_features }}
    WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY station_id
)
SELECT r.*, CASE WHEN s.station_id IS NOT NULL THEN {{ distance_km(r, s) }} END AS offset_km
FROM reported r LEFT JOIN {{ located(stations) }} s ON r.station_id = s.station_id
