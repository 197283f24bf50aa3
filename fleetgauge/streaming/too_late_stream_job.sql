SELECT message_id, device_id, event_ms, cpu_usage
FROM $valid_messages
WHERE clock_ms >= (event_ms // 60000 + 40) * 60000
