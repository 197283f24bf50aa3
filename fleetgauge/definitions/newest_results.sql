-- Each device's newest stored window.
SELECT *
FROM metrics_by_device
QUALIFY window_end = max(window_end) OVER (PARTITION BY device_id)
