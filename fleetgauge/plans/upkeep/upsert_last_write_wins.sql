SELECT
    device_id, window_start, window_end, percentile95, last_updated, write_id, written_at,
    count(DISTINCT write_id) OVER same_key AS write_count
FROM metric_writes
WINDOW same_key AS (PARTITION BY device_id, window_end)
QUALIFY row_number() OVER (same_key ORDER BY written_at DESC, write_id DESC) = 1
