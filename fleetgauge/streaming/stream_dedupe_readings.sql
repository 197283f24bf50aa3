SELECT reading_id, received_at, device_id, event_ms, cpu_usage
FROM $valid_readings
WINDOW copies AS (PARTITION BY device_id, event_ms, cpu_usage ORDER BY received_at, reading_id)
QUALIFY (lag(received_at) OVER copies >= received_at - INTERVAL 10 MINUTE) IS NOT TRUE
