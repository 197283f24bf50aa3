WITH routed AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, topic_partition) AS in_partition
    FROM $valid_messages
)
SELECT
    device_id,
    count(*) AS message_count,
    count(*) FILTER (message_key IS NULL) AS missing_key_count,
    count(*) FILTER (message_key <> device_id) AS foreign_key_count,
    count(DISTINCT topic_partition)::INTEGER AS partition_count,
    first(topic_partition ORDER BY in_partition DESC, topic_partition) AS home_partition,
    count(*) - max(in_partition) AS stray_count
FROM routed
GROUP BY ALL
