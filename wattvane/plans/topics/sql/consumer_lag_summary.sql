SELECT checked_at, topic, consumer_group, count(*) AS n_partitions,
    count(*) FILTER (committed_offset > 0 AND backlog > 0) AS lagging_partitions,
    CAST(sum(if(committed_offset > 0, backlog, 0)) AS BIGINT) AS total_lag
FROM {{ partition_lag }}
GROUP BY ALL
