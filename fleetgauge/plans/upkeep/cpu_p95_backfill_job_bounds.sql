SELECT
    window_end,
    device_id,
    coalesce(recomputed.window_start, stored.window_start) AS window_start,
    sample_count,
    coalesce(percentile95_low, percentile95) AS percentile95_low,
    coalesce(percentile95_high, percentile95) AS percentile95_high
FROM metrics_by_window AS stored
FULL JOIN $device_windows AS recomputed USING (device_id, window_end)
