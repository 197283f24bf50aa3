SELECT message_id, device_id, event_ms, make_timestamptz(event_ms * 1000) AS event_time, cpu_usage
FROM $valid_messages
