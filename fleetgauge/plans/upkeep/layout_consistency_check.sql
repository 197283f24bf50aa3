SELECT
    device_id,
    window_end,
    CASE
        WHEN w.device_id IS NULL THEN 'only_by_device'
        WHEN d.device_id IS NULL THEN 'only_by_window'
        WHEN d.percentile95 IS DISTINCT FROM w.percentile95 THEN 'value_differs'
        WHEN d.window_start IS DISTINCT FROM w.window_start
            OR d.last_updated IS DISTINCT FROM w.last_updated THEN 'metadata_differs'
    END AS problem,
    d.percentile95 AS p95_by_device,
    w.percentile95 AS p95_by_window
FROM metrics_by_device AS d FULL JOIN metrics_by_window AS w USING (device_id, window_end)
WHERE problem IS NOT NULL
