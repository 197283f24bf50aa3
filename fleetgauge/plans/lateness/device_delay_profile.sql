SELECT
    device_id,
    count(*) AS reading_count,
    min(delay) AS min_delay_ms,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_ms,
    list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_delay_ms,
    max(delay) AS max_delay_ms,
    count(*) FILTER (delay > 300000) AS behind_count,
    count(*) FILTER (delay < -300000) AS ahead_count
FROM (SELECT device_id, epoch_us(received_at) // 1000 - event_ms AS delay FROM $valid_readings)
GROUP BY device_id
