WITH counted AS (
    SELECT window_start, window_end, count(*) AS reading_count, count(DISTINCT device_id) AS devices
    FROM $window_readings
    GROUP BY ALL
)
SELECT
    * EXCLUDE (devices),
    greatest(devices - greatest(2, 0.05 * devices), 1) AS active_devices_low,
    devices + greatest(2, 0.05 * devices) AS active_devices_high
FROM counted
