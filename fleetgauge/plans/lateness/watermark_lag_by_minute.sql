WITH readings AS (SELECT *, epoch_us(received_at) // 60000000 AS minute FROM $valid_readings),
minutes AS (
    SELECT minute, count(*) AS reading_count, max(max(event_ms)) OVER (ORDER BY minute) AS latest_ms
    FROM readings
    GROUP BY minute
),
first_senders AS (
    SELECT event_ms AS latest_ms, first(device_id ORDER BY received_at, reading_id) AS device_id
    FROM readings
    GROUP BY ALL
)
SELECT
    to_timestamp(minute * 60) AS received_minute,
    reading_count,
    latest_ms - 300001 AS watermark_ms,
    (minute + 1) * 60000 - watermark_ms AS lag_ms,
    device_id AS leading_device
FROM minutes JOIN first_senders USING (latest_ms)
