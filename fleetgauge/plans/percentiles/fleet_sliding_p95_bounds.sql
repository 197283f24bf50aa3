WITH pooled AS (
    SELECT
        window_start, window_end, max(cpu_usage) AS max_usage, list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    GROUP BY ALL
)
SELECT window_start, window_end, sample_count, max_usage, percentile95_low, percentile95_high
FROM pooled, $p95_of_sorted
