WITH hours AS $device_hours
SELECT
    this.device_id,
    this.hour_start,
    this.exact_p95 AS actual_p95,
    previous.exact_p95 AS previous_p95,
    0 AS predicted_p95_low,
    100 AS predicted_p95_high
FROM hours AS this
JOIN hours AS previous
    ON previous.device_id = this.device_id
    AND previous.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.hour_start >= TIMESTAMPTZ '2025-03-09 12:00:00+00'
