WITH checks AS (
    SELECT checked_at, topic, consumer_group, coalesce(total_lag, 0) AS backlog,
        min(if(backlog = 0, checked_at, NULL)) OVER (
            PARTITION BY topic, consumer_group ORDER BY checked_at DESC
        ) AS recovered_at
    FROM (SELECT DISTINCT checked_at, topic, consumer_group FROM topic_offsets)
    LEFT JOIN {{ consumer_lag_summary }} USING (checked_at, topic, consumer_group)
)
SELECT topic, consumer_group, min(checked_at) AS started_at, max(checked_at) AS last_at,
    count(*) AS n_checks, max(backlog) AS peak_backlog, recovered_at
FROM checks
WHERE backlog > 0
GROUP BY ALL
