WITH placed AS (
    SELECT event_type, value, date_trunc('hour', ts) - to_hours(unnest(range(24))) AS window_start
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
pooled AS (
    SELECT event_type, window_start, list_sort(list(value)) AS sorted FROM placed GROUP BY ALL
)
SELECT
    event_type,
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    sample_count,
    percentile95_low AS quantile_value_low,
    percentile95_high AS quantile_value_high
FROM pooled, $p95_of_sorted
