-- Every device and hour of the archive with all its values.
SELECT *
FROM (
    SELECT
        device_id,
        to_timestamp(event_ms // 3600000 * 3600) AS hour_start,
        list_sort(list(cpu_usage)) AS sorted
    FROM $valid_readings
    GROUP BY ALL
), $p95_of_sorted
