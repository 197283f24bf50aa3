WITH closed AS (
    SELECT device_id, window_start, window_end, list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    WHERE outcome <> 'dropped' AND end_ms + 600000 <= (SELECT max(event_ms) FROM $valid_readings)
    GROUP BY ALL
)
SELECT device_id, window_start, window_end, sample_count, percentile95_low, percentile95_high
FROM closed, $p95_of_sorted
