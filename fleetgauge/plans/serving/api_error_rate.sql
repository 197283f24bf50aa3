SELECT
    to_timestamp(epoch_us(requested_at) // 300000000 * 300) AS period_start,
    CASE
        WHEN regexp_full_match(request_path, '/metrics/devices/[^/]+') THEN 'device'
        WHEN regexp_full_match(request_path, '/metrics/top/[0-9]+') THEN 'top'
        ELSE 'other'
    END AS route,
    count(*) AS request_count,
    count(failure) AS failure_count,
    failure_count / request_count AS error_rate,
    20 * failure_count > request_count AS alert
FROM (SELECT DISTINCT * FROM api_requests)
GROUP BY period_start, route
