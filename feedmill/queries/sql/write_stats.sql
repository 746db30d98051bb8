SELECT *, 0::BIGINT AS successful, 0::BIGINT AS failed, 0::BIGINT AS records_anonymized FROM partition_stats
UNION ALL
SELECT 'erasure-requests', feed_date, feed_hour, processed, 0, 0, 0, successful, failed, records_anonymized
       FROM request_counts
