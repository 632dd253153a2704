WITH times AS (
    SELECT station_id, observed,
        observed > lag(observed) OVER (PARTITION BY station_id ORDER BY observed) + to_minutes(90)
            AS after_outage
    FROM (SELECT DISTINCT station_id, observed FROM observations)
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_outage) OVER (PARTITION BY station_id ORDER BY observed) AS outages
    FROM times
)
SELECT station_id, min(observed) AS session_start, max(observed) AS session_end, count(*) AS n_times
FROM numbered
GROUP BY station_id, outages
