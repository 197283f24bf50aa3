SELECT
    topic_partition,
    count(*) AS consumed_count,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM device_messages
WHERE received_at >= TIMESTAMPTZ '2025-03-10 23:00:00+00'
GROUP BY ALL
