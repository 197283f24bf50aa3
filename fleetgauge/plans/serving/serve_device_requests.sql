WITH lookups AS (
    SELECT DISTINCT request_id, split_part(request_path, '/', 4) AS device_id
    FROM api_requests
    WHERE regexp_full_match(request_path, '/metrics/devices/[^/]+')
)
SELECT
    request_id,
    device_id,
    CASE WHEN window_end IS NULL THEN 404 ELSE 200 END AS status,
    window_end,
    percentile95
FROM lookups LEFT JOIN $newest_results USING (device_id)
