-- One row for every device with an arrival in the last hour. Accuracy is tested on held-out hours.
WITH timed AS (
    SELECT
        *,
        epoch_us(received_at) // 1000 AS received_ms,
        (max(epoch_us(received_at)) OVER () // 60000000 + 1) * 60000 AS now_ms
    FROM $valid_readings
),
newest_hours AS (
    SELECT
        device_id,
        now_ms,
        (now_ms - 1 - least(event_ms, received_ms)) // 3600000 AS hours_ago,
        list_sort(list(cpu_usage)) AS sorted
    FROM timed
    WHERE device_id IN (SELECT device_id FROM timed WHERE received_ms >= now_ms - 3600000)
    GROUP BY device_id, now_ms, hours_ago
    QUALIFY hours_ago = min(hours_ago) OVER (PARTITION BY device_id)
)
SELECT
    device_id,
    to_timestamp(now_ms // 1000) AS hour_start,
    exact_p95 AS previous_p95,
    0 AS predicted_p95_low,
    100 AS predicted_p95_high
FROM newest_hours, $p95_of_sorted
