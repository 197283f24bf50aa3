WITH delays AS (
    SELECT
        window_end,
        floor((epoch_us(last_updated) - epoch_us(window_end)) / 1000)::BIGINT AS delay
    FROM metrics_by_window
)
SELECT
    window_end,
    count(*) AS device_count,
    count(*) - count(delay) AS unstamped_count,
    min(delay) AS min_delay_ms,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_ms,
    list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay_ms,
    max(delay) AS max_delay_ms,
    count(*) FILTER (delay > 600000) AS overdue_count
FROM delays
GROUP BY window_end
