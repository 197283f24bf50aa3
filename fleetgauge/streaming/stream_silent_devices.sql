SELECT
    device_id,
    received_at AS silent_since,
    lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
FROM device_readings
WHERE device_id IS NOT NULL
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTE
