SELECT device_id, window_start, window_end, sample_count, percentile95_low, percentile95_high
FROM $device_windows
WHERE end_ms + 300000 > (SELECT max(event_ms) FROM $valid_readings)
