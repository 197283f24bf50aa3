WITH counted AS (
    SELECT
        *,
        to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS received_hour,
        count(*) OVER (PARTITION BY topic_partition, epoch_us(received_at) // 60000000)
            AS in_minute,
        count(message_key) OVER (PARTITION BY topic_partition, received_hour, message_key) AS of_key
    FROM device_messages
)
SELECT
    topic_partition,
    received_hour,
    count(*) AS message_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    max(in_minute) AS peak_per_minute,
    count(*) / sum(count(*)) OVER (PARTITION BY received_hour) AS hour_share,
    first(message_key ORDER BY of_key DESC, message_key) AS top_key,
    max(of_key) AS top_key_count
FROM counted
GROUP BY topic_partition, received_hour
