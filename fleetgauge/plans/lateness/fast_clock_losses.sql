WITH honest AS (
    SELECT reading_id, max(least(event_ms, epoch_us(received_at) // 1000)) OVER (
        ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS honest_ms
    FROM $valid_readings
)
SELECT
    to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS received_hour,
    count(DISTINCT reading_id) AS reading_count,
    count(DISTINCT reading_id) FILTER (event_ms > epoch_us(received_at) // 1000) AS ahead_count,
    count(*) FILTER (outcome = 'dropped') AS dropped_pairs,
    dropped_pairs - count(*) FILTER (honest_ms >= end_ms + 600000) AS avoidable_pairs
FROM $window_readings JOIN honest USING (reading_id)
GROUP BY received_hour
