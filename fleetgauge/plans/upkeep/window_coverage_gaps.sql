WITH gaps AS (
    SELECT
        device_id,
        lag(epoch_ms(window_end)) OVER (PARTITION BY device_id ORDER BY window_end) + 60000
            AS first_ms,
        epoch_ms(window_end) - 60000 AS last_ms
    FROM metrics_by_device
    QUALIFY first_ms <= last_ms
)
SELECT
    gaps.device_id,
    to_timestamp(first_ms // 1000) AS first_missing_end,
    to_timestamp(last_ms // 1000) AS last_missing_end,
    (last_ms - first_ms) // 60000 + 1 AS missing_windows,
    count(event_ms) AS reading_count
FROM gaps
LEFT JOIN $valid_readings AS readings
    ON readings.device_id = gaps.device_id AND event_ms >= first_ms - 1800000 AND event_ms < last_ms
GROUP BY ALL
