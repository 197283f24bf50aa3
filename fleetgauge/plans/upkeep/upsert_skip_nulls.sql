SELECT
    merged.* EXCLUDE (layout),
    CASE
        WHEN stored.device_id IS NULL THEN 'inserted'
        WHEN merged.window_start IS DISTINCT FROM stored.window_start
            OR merged.percentile95 IS DISTINCT FROM stored.percentile95
            OR merged.last_updated IS DISTINCT FROM stored.last_updated THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM $upserted_results AS merged
LEFT JOIN metrics_by_device AS stored USING (device_id, window_end)
WHERE layout = 'by_device'
