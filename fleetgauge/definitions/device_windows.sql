-- Every device and window of the archive with all its values, however late they came.
SELECT *
FROM (
    SELECT device_id, window_start, window_end, end_ms, list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    GROUP BY ALL
), $p95_of_sorted
