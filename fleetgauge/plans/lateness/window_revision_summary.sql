WITH revised AS (
    SELECT
        device_id,
        window_end,
        count(*) FILTER (outcome = 'late') AS late_count,
        first(cpu_usage ORDER BY received_at, reading_id) AS first_value,
        list_sort(list(cpu_usage) FILTER (outcome = 'on_time')) AS on_time,
        list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    WHERE outcome <> 'dropped'
    GROUP BY ALL
    HAVING late_count > 0
)
SELECT
    device_id,
    window_end,
    late_count + (on_time IS NOT NULL)::INTEGER AS firing_count,
    coalesce(on_time[(95 * len(on_time) + 99) // 100], first_value) AS first_p95,
    sample_count AS final_count,
    exact_p95 AS final_p95
FROM revised, $p95_of_sorted
