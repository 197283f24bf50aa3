SELECT
    reading_id,
    device_id,
    event_ms,
    clock_ms AS max_seen_ms,
    (count(*) FILTER (outcome = 'on_time'))::INTEGER AS on_time_windows,
    (count(*) FILTER (outcome = 'late'))::INTEGER AS revised_windows,
    (count(*) FILTER (outcome = 'dropped'))::INTEGER AS expired_windows,
    bool_and(outcome = 'dropped') AS too_late
FROM $window_readings
GROUP BY ALL
