WITH active AS (
    SELECT
        to_timestamp(epoch_us(received_at) // 60000000 * 60) AS received_minute,
        topic_partition,
        count(*) AS readings,
        max(event_ms) AS latest_ms
    FROM $valid_readings
    GROUP BY ALL
),
slots AS (
    SELECT DISTINCT
        received_minute,
        unnest((SELECT list(DISTINCT topic_partition) FROM active)) AS topic_partition
    FROM active
),
marked AS (
    SELECT
        received_minute,
        topic_partition,
        coalesce(readings, 0) AS reading_count,
        max(latest_ms) OVER (PARTITION BY topic_partition ORDER BY received_minute) - 300001
            AS watermark_ms
    FROM slots LEFT JOIN active USING (received_minute, topic_partition)
)
SELECT
    *,
    CASE WHEN bool_and(watermark_ms IS NOT NULL) OVER same_minute
        THEN min(watermark_ms) OVER same_minute END AS combined_watermark_ms,
    watermark_ms IS NULL OR (watermark_ms = combined_watermark_ms) IS TRUE AS holds_back
FROM marked
WINDOW same_minute AS (PARTITION BY received_minute)
