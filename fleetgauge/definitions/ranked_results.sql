-- The stored results that have a value, ranked within their window.
SELECT
    (row_number() OVER (
        PARTITION BY window_end ORDER BY percentile95 DESC, device_id DESC
    ))::INTEGER AS top_rank,
    device_id, window_start, window_end, percentile95, last_updated
FROM metrics_by_window
WHERE percentile95 IS NOT NULL
