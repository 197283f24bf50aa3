SELECT max(window_end) AS latest_window_end, count(*) AS device_count
FROM metrics_by_window
WHERE window_end = (SELECT max(window_end) FROM metrics_by_window)
