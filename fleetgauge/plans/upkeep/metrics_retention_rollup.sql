WITH expired AS (
    SELECT
        device_id,
        epoch_us(window_end) // 3600000000 AS hour,
        CASE WHEN isfinite(percentile95) THEN percentile95 END AS value
    FROM metrics_by_device
    QUALIFY hour < max(hour) OVER () - 2
)
SELECT
    device_id,
    to_timestamp(hour * 3600) AS hour_start,
    count(*) AS window_count,
    count(value) AS value_count,
    min(value) AS min_p95,
    avg(value) AS mean_p95,
    max(value) AS max_p95
FROM expired
GROUP BY ALL
