SELECT DISTINCT topic, partition_no, msg_offset, appended_at, try(decode(msg_value)) AS payload
FROM topic_messages
WHERE payload IS NOT NULL
