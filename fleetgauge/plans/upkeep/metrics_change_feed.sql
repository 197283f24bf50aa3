WITH history AS (
    SELECT
        *,
        count(*) OVER earlier = 0 AS is_insert,
        last_value(percentile95 IGNORE NULLS) OVER earlier AS old_p95
    FROM (FROM metrics_by_window UNION BY NAME FROM metric_writes)
    WINDOW earlier AS (
        PARTITION BY device_id, window_end
        ORDER BY written_at NULLS FIRST, write_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    write_id,
    written_at,
    device_id,
    window_end,
    CASE WHEN is_insert THEN 'insert' ELSE 'update' END AS change_type,
    old_p95,
    coalesce(percentile95, old_p95) AS new_p95
FROM history
WHERE write_id IS NOT NULL AND (is_insert OR new_p95 IS DISTINCT FROM old_p95)
