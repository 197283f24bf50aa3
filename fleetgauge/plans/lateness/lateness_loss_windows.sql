WITH with_losses AS (
    SELECT
        device_id,
        window_end,
        list_sort(list(cpu_usage) FILTER (outcome <> 'dropped')) AS served,
        list_sort(list(cpu_usage)) AS sorted
    FROM $window_readings
    GROUP BY ALL
    HAVING bool_or(outcome = 'dropped')
)
SELECT
    device_id,
    window_end,
    coalesce(len(served), 0) AS served_count,
    sample_count AS full_count,
    served[(95 * len(served) + 99) // 100] AS served_p95,
    exact_p95 AS full_p95,
    served_p95 IS DISTINCT FROM full_p95 AS changed
FROM with_losses, $p95_of_sorted
