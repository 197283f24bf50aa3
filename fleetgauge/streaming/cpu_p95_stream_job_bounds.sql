WITH placed AS (
    SELECT *, (event_ms // 60000 + unnest(range(1, 31))) * 60000 AS end_ms FROM $valid_messages
),
served AS (
    SELECT device_id, end_ms, list_sort(list(cpu_usage)) AS sorted
    FROM placed
    WHERE (clock_ms >= end_ms + 600000) IS NOT TRUE
        AND end_ms + 300000 <= (SELECT max(event_ms) FROM placed)
    GROUP BY ALL
)
SELECT
    device_id,
    to_timestamp(end_ms // 1000 - 1800) AS window_start,
    to_timestamp(end_ms // 1000) AS window_end,
    sample_count,
    percentile95_low,
    percentile95_high
FROM served, $p95_of_sorted
