-- Each usable reading in each of its 30 windows, with how it fared there.
WITH clocked AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock_ms
    FROM $valid_readings
),
placed AS (SELECT *, (event_ms // 60000 + unnest(range(1, 31))) * 60000 AS end_ms FROM clocked)
SELECT
    *,
    to_timestamp(end_ms // 1000 - 1800) AS window_start,
    to_timestamp(end_ms // 1000) AS window_end,
    CASE
        WHEN clock_ms >= end_ms + 600000 THEN 'dropped'
        WHEN clock_ms >= end_ms + 300000 THEN 'late'
        ELSE 'on_time'
    END AS outcome
FROM placed
