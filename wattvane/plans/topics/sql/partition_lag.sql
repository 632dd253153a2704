SELECT DISTINCT checked_at, topic, consumer_group, partition_no,
    ends.log_offset AS end_offset,
    greatest(coalesce(commits.log_offset, 0), 0) AS committed_offset,
    greatest(end_offset - committed_offset, 0) AS backlog
FROM (SELECT * FROM topic_offsets WHERE offset_kind = 'end' AND log_offset IS NOT NULL) ends
LEFT JOIN (SELECT * FROM topic_offsets WHERE offset_kind = 'committed') commits
    USING (checked_at, topic, consumer_group, partition_no)
