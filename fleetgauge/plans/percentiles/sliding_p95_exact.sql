SELECT
    device_id,
    window_start,
    window_end,
    sample_count,
    exact_p95 AS percentile95,
    list_aggregate(sorted, 'quantile_cont', 0.95) AS p95_interpolated
FROM $device_windows
