SELECT topic, try(decode(msg_key)) AS record_key, count(*) AS n_messages,
    count(DISTINCT msg_value) AS n_values, min(appended_at) AS first_at, max(appended_at) AS last_at
FROM (SELECT DISTINCT * FROM topic_messages)
WHERE record_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY ALL
