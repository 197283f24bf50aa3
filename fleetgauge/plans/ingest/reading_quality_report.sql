WITH classified AS (
    SELECT *, CASE
        WHEN device_id IS NULL THEN 'device'
        WHEN event_ms IS NULL OR event_ms <= 0 OR event_ms >= 4000000000000 THEN 'time'
        WHEN cpu_usage IS NULL OR NOT isfinite(cpu_usage) THEN 'usage'
    END AS defect
    FROM device_readings
)
SELECT
    to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS received_hour,
    count(*) AS row_count,
    count(*) FILTER (defect = 'device') AS bad_device,
    count(*) FILTER (defect = 'time') AS bad_time,
    count(*) FILTER (defect = 'usage') AS bad_usage,
    count(*) FILTER (defect IS NULL) AS valid_count,
    count(*) FILTER (defect IS NULL AND cpu_usage NOT BETWEEN 0 AND 100) AS out_of_range
FROM classified
GROUP BY ALL
