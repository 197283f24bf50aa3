WITH overloaded AS (
    SELECT *, epoch_us(window_end) // 60000000
        - row_number() OVER (PARTITION BY device_id ORDER BY window_end) AS run
    FROM metrics_by_device
    WHERE isfinite(percentile95) AND percentile95 >= 90
)
SELECT
    device_id,
    min(window_end) AS first_window_end,
    max(window_end) AS last_window_end,
    count(*) AS window_count,
    max(percentile95) AS peak_p95,
    first(window_end ORDER BY percentile95 DESC, window_end) AS peak_window_end,
    max(window_end) = (SELECT max(window_end) FROM metrics_by_device) AS ongoing
FROM overloaded
GROUP BY device_id, run
