WITH served AS (
    SELECT
        device_id,
        window_start,
        window_end,
        count(*) FILTER (outcome = 'late') AS late_count,
        list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    WHERE outcome <> 'dropped' AND end_ms + 300000 <= (SELECT max(event_ms) FROM $valid_readings)
    GROUP BY ALL
)
SELECT device_id, window_start, window_end, sample_count, late_count, exact_p95 AS percentile95
FROM served, $p95_of_sorted
