SELECT
    device_id,
    to_timestamp(event_ms // 3600000 * 3600) AS event_hour,
    count(*) AS event_count,
    sum(delivery_count)::BIGINT AS delivery_count,
    max(epoch_us(first_received_at) // 1000 - event_ms) AS max_delay_ms
FROM $late_events
GROUP BY ALL
