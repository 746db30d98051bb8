-- Every message once, numbered in log order. Bytes that are not UTF-8 read as null.
SELECT topic, msg_partition, msg_offset, msg_time,
       try(decode(msg_key)) AS msg_key,
       try(decode(msg_value)) AS line_text,
       row_number() OVER (ORDER BY msg_time, topic, msg_partition, msg_offset) AS arrival
FROM (SELECT DISTINCT * FROM topic_log)
