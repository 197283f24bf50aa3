SELECT
    device_id,
    hour_start,
    sample_count,
    sorted[1] AS min_usage,
    sorted[sample_count] AS max_usage,
    sorted[(49 * sample_count + 99) // 100] AS p50_low,
    sorted[(51 * sample_count + 99) // 100] AS p50_high,
    percentile95_low,
    percentile95_high
FROM $device_hours
