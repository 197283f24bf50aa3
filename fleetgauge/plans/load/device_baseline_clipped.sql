WITH RECURSIVE passes AS (
    SELECT device_id, count(*) AS reading_count, 0 AS clip_rounds, list(cpu_usage) AS kept
    FROM $valid_readings
    GROUP BY device_id
    UNION ALL
    SELECT device_id, reading_count, clip_rounds + 1, remaining
    FROM (
        SELECT
            *,
            [usage FOR usage IN kept IF abs(usage - mean) <= 3 * deviation + 1e-9] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE clip_rounds < 10 AND len(remaining) < len(kept)
)
SELECT
    device_id,
    reading_count,
    len(kept) AS kept_count,
    clip_rounds,
    list_avg(kept) AS baseline_mean,
    baseline_mean + 3 * list_stddev_pop(kept) AS alert_level
FROM passes
QUALIFY clip_rounds = max(clip_rounds) OVER (PARTITION BY device_id)
