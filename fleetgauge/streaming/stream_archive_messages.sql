SELECT
    device_id,
    make_timestamp(event_ms * 1000)::DATE AS event_date,
    count(*) AS reading_count,
    min(event_ms) AS first_event_ms,
    max(event_ms) AS last_event_ms,
    max(cpu_usage) AS max_usage
FROM $valid_messages
GROUP BY ALL
