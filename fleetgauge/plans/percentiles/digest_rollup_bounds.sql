WITH dated AS (
    SELECT *, strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS day FROM $valid_readings
),
levels AS (
    SELECT device_id, day, list_sort(list(cpu_usage)) AS sorted
    FROM dated
    GROUP BY CUBE (device_id, day)
    HAVING count(*) > 0
)
SELECT
    CASE WHEN device_id IS NULL THEN 'fleet' ELSE 'device' END AS scope,
    coalesce(device_id, '') AS device_id,
    coalesce(day, 'all') AS period,
    sample_count,
    percentile95_low,
    percentile95_high
FROM levels, $p95_of_sorted
