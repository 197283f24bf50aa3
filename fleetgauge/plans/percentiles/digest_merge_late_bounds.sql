WITH both_kinds AS (
    SELECT device_id, event_ms, cpu_usage, false AS is_letter FROM $valid_readings
    UNION ALL
    SELECT device_id, event_ms, cpu_usage, true FROM $late_events
),
corrected AS (
    SELECT
        device_id,
        to_timestamp(event_ms // 3600000 * 3600) AS hour_start,
        count(*) FILTER (NOT is_letter) AS base_count,
        count(*) FILTER (is_letter) AS added_count,
        list_sort(list(cpu_usage)) AS sorted
    FROM both_kinds
    GROUP BY ALL
    HAVING added_count > 0
)
SELECT device_id, hour_start, base_count, added_count, percentile95_low, percentile95_high
FROM corrected, $p95_of_sorted
