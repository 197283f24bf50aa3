WITH current_writes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM metric_writes WHERE isfinite(percentile95))
    QUALIFY window_end = max(window_end) OVER (PARTITION BY device_id ORDER BY written_at, write_id)
)
SELECT
    write_id, written_at, device_id, window_end, percentile95,
    CASE WHEN percentile95 >= 90 THEN 'raised' ELSE 'cleared' END AS transition
FROM current_writes
WHERE percentile95 >= 90 OR percentile95 < 80
QUALIFY transition
    <> lag(transition, 1, 'cleared') OVER (PARTITION BY device_id ORDER BY written_at, write_id)
