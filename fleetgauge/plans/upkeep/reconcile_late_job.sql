WITH letters AS (SELECT device_id, event_ms, cpu_usage FROM $late_events),
readings AS (SELECT device_id, event_ms, cpu_usage FROM $valid_readings),
touched AS (SELECT device_id, event_ms // 60000 + unnest(range(1, 31)) AS end_minute FROM letters),
placed AS (
    SELECT *, event_ms // 60000 + unnest(range(1, 31)) AS end_minute
    FROM (FROM readings UNION ALL (FROM letters EXCEPT FROM readings))
),
pooled AS (
    SELECT
        device_id,
        to_timestamp(end_minute * 60) AS window_end,
        list_sort(list(cpu_usage)) AS sorted
    FROM placed SEMI JOIN touched USING (device_id, end_minute)
    GROUP BY ALL
)
SELECT
    device_id,
    window_end - INTERVAL 30 MINUTE AS window_start,
    window_end,
    sample_count,
    exact_p95 AS percentile95,
    stored.percentile95 AS stored_p95,
    CASE
        WHEN stored.device_id IS NULL THEN 'insert'
        WHEN stored.percentile95 = exact_p95 THEN 'keep'
        ELSE 'update'
    END AS change_type
FROM (FROM pooled, $p95_of_sorted)
LEFT JOIN metrics_by_device AS stored USING (device_id, window_end)
