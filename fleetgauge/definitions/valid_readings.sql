-- The usable readings of the archive.
SELECT *
FROM device_readings
WHERE device_id IS NOT NULL AND event_ms > 0 AND event_ms < 4000000000000 AND isfinite(cpu_usage)
