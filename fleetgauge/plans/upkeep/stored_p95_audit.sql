SELECT
    device_id,
    window_end,
    percentile95,
    coalesce(sample_count, 0) AS sample_count,
    CASE WHEN NOT isnan(percentile95)
        THEN coalesce(len([usage FOR usage IN sorted IF usage < percentile95]), 0)
    END AS below_count,
    CASE
        WHEN percentile95 IS NULL OR isnan(percentile95) THEN 'no_value'
        WHEN sorted IS NULL THEN 'no_readings'
        WHEN percentile95 < percentile95_low THEN 'low'
        WHEN percentile95 > percentile95_high THEN 'high'
        ELSE 'ok'
    END AS verdict
FROM metrics_by_device LEFT JOIN $device_windows USING (device_id, window_end)
