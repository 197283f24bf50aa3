SELECT device_id, event_ms, cpu_usage, delivery_count, first_letter_id, first_received_at
FROM $late_events
