SELECT topic, msg_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM (SELECT *, greatest(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1,
     0) AS gap
      FROM topic_log)
GROUP BY topic, msg_partition
