SELECT
    row_number() OVER (ORDER BY device_id DESC) AS row_in_window,
    device_id, window_start, window_end, percentile95, last_updated
FROM metrics_by_window
WHERE window_end = TIMESTAMPTZ '2025-03-10 01:45:00+00'
