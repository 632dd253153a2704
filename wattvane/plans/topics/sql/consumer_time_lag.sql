SELECT checked_at, p.topic, consumer_group, p.partition_no,
    count(DISTINCT msg_offset) AS n_waiting,
    min(msg_offset) AS oldest_offset,
    CASE WHEN n_waiting > 0 THEN
        greatest((epoch_us(checked_at) - epoch_us(arg_min(appended_at, msg_offset))) // 1000000, 0)
    END AS wait_seconds
FROM {{ partition_lag }} p
LEFT JOIN topic_messages m ON m.topic = p.topic AND m.partition_no = p.partition_no
    AND msg_offset >= committed_offset AND msg_offset < end_offset
GROUP BY checked_at, p.topic, consumer_group, p.partition_no
