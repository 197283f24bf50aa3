WITH placed AS (
    SELECT *, (event_ms // 60000 + unnest(range(1, 31))) * 60000 AS end_ms FROM $valid_messages
),
due AS (SELECT * FROM placed WHERE end_ms + 300000 <= (SELECT max(event_ms) FROM placed)),
newest AS (
    SELECT device_id, end_ms, list_sort(list(cpu_usage)) AS sorted
    FROM due
    WHERE end_ms = (SELECT max(end_ms) FROM due)
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY exact_p95 DESC, device_id DESC))::INTEGER AS top_rank,
    device_id,
    to_timestamp(end_ms // 1000 - 1800) AS window_start,
    to_timestamp(end_ms // 1000) AS window_end,
    sample_count,
    exact_p95 AS percentile95
FROM newest, $p95_of_sorted
QUALIFY top_rank <= 10
