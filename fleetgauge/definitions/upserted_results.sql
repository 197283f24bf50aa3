-- Both serving tables once all writes are applied: each field is its last value that is not null.
WITH history AS (
    SELECT 'by_device' AS layout, * FROM metrics_by_device
    UNION ALL BY NAME
    SELECT 'by_window' AS layout, * FROM metrics_by_window
    UNION ALL BY NAME
    SELECT unnest(['by_device', 'by_window']) AS layout, * FROM metric_writes
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY written_at NULLS FIRST, write_id) AS step FROM history
)
SELECT
    layout,
    device_id,
    arg_max(window_start, step) FILTER (window_start IS NOT NULL) AS window_start,
    window_end,
    arg_max(percentile95, step) FILTER (percentile95 IS NOT NULL) AS percentile95,
    arg_max(last_updated, step) FILTER (last_updated IS NOT NULL) AS last_updated
FROM numbered
GROUP BY layout, device_id, window_end
