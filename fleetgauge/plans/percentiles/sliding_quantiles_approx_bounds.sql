SELECT
    device_id,
    window_start,
    window_end,
    sample_count,
    sorted[(49 * sample_count + 99) // 100] AS p50_low,
    sorted[(51 * sample_count + 99) // 100] AS p50_high,
    sorted[(89 * sample_count + 99) // 100] AS p90_low,
    sorted[(91 * sample_count + 99) // 100] AS p90_high,
    percentile95_low AS p95_low,
    percentile95_high AS p95_high,
    sorted[(98 * sample_count + 99) // 100] AS p99_low,
    sorted[sample_count] AS p99_high
FROM $device_windows
