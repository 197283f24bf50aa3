WITH policies AS (SELECT unnest([0, 1, 2, 5, 10, 15, 30, 60]) AS lateness_minutes),
per_reading AS (
    SELECT
        lateness_minutes,
        reading_id,
        count(*) FILTER (outcome = 'on_time') AS on_time,
        count(*) FILTER (clock_ms >= end_ms + (5 + lateness_minutes) * 60000) AS dropped
    FROM (
        SELECT *, unnest((SELECT list(lateness_minutes) FROM policies)) AS lateness_minutes
        FROM $window_readings
    )
    GROUP BY ALL
)
SELECT
    lateness_minutes,
    coalesce(sum(on_time), 0)::BIGINT AS on_time_pairs,
    coalesce(sum(30 - on_time - dropped), 0)::BIGINT AS revised_pairs,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_pairs,
    count(*) FILTER (dropped > 0) AS affected_readings,
    count(*) FILTER (dropped = 30) AS too_late_readings
FROM policies LEFT JOIN per_reading USING (lateness_minutes)
GROUP BY ALL
