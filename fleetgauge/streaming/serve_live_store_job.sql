WITH asked AS (
    SELECT DISTINCT
        request_id,
        requested_at,
        nullif(regexp_extract(request_path, '\A/metrics/devices/([^/]+)\z', 1), '') AS device,
        try_cast(regexp_extract(request_path, '\A/metrics/top/([0-9]+)\z', 1) AS INTEGER) AS n
    FROM api_requests
),
by_device AS (FROM metrics_by_device UNION ALL BY NAME FROM metric_writes),
by_window AS (FROM metrics_by_window UNION ALL BY NAME FROM metric_writes),
windows AS (
    SELECT window_end, min(coalesce(written_at, '-infinity')) AS since FROM by_window GROUP BY ALL
),
seen AS (
    SELECT request_id, 1 AS n, true AS is_lookup, by_device.*
    FROM asked JOIN by_device ON device = device_id
    WHERE (written_at > requested_at) IS NOT TRUE
    QUALIFY window_end = max(window_end) OVER (PARTITION BY request_id)
    UNION ALL BY NAME
    SELECT request_id, n, false AS is_lookup, by_window.*
    FROM (
        SELECT request_id, requested_at, n, max(window_end) AS newest
        FROM asked JOIN windows ON since <= requested_at
        WHERE n IS NOT NULL
        GROUP BY ALL
    ) JOIN by_window ON window_end = newest
    WHERE (written_at > requested_at) IS NOT TRUE
),
folded AS (
    SELECT
        request_id, n, is_lookup, device_id, window_end,
        any_value(window_start ORDER BY written_at DESC, write_id DESC) AS window_start,
        any_value(percentile95 ORDER BY written_at DESC, write_id DESC) AS percentile95,
        any_value(last_updated ORDER BY written_at DESC, write_id DESC) AS last_updated
    FROM seen
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id ORDER BY percentile95 DESC, device_id DESC
    )::INTEGER AS place
    FROM folded
    WHERE is_lookup OR percentile95 IS NOT NULL
    QUALIFY place <= n
)
SELECT
    request_id, coalesce(place, 0) AS answer_rank,
    device_id, window_start, window_end, percentile95, last_updated
FROM asked LEFT JOIN ranked USING (request_id)
WHERE device IS NOT NULL OR asked.n IS NOT NULL
