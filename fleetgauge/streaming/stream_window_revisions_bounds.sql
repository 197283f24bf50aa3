WITH accepted AS (
    SELECT
        device_id,
        window_end,
        greatest(count(*) FILTER (outcome = 'on_time'), 1) AS first_count,
        list(cpu_usage ORDER BY received_at, reading_id) AS arrivals
    FROM $window_readings
    WHERE outcome <> 'dropped' AND end_ms + 300000 <= (SELECT max(event_ms) FROM $valid_readings)
    GROUP BY device_id, window_end
),
firings AS (
    SELECT
        device_id,
        window_end,
        (held - first_count + 1)::INTEGER AS revision,
        list_sort(arrivals[:held]) AS sorted
    FROM (SELECT *, unnest(generate_series(first_count, len(arrivals))) AS held FROM accepted)
)
SELECT device_id, window_end, revision, sample_count, percentile95_low, percentile95_high
FROM firings, $p95_of_sorted
