WITH listed AS (
    SELECT DISTINCT station_id, unnest(parameter_ids) AS parameter_id, true AS is_listed
    FROM stations
),
delivered AS (
    SELECT station_id, parameter_id, count(DISTINCT {{ floor_minutes(observed, 60) }}) AS hours,
        max(observed) AS last_observed
    FROM observations SEMI JOIN stations USING (station_id)
    WHERE isfinite(reading)
    GROUP BY ALL
)
SELECT station_id, parameter_id,
    CASE WHEN hours IS NULL THEN 'silent' WHEN is_listed THEN 'reporting' ELSE 'unlisted' END
        AS status,
    coalesce(hours, 0) AS n_hours,
    last_observed
FROM listed FULL JOIN delivered USING (station_id, parameter_id)
WHERE parameter_id IS NOT NULL
