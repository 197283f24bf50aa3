WITH asked AS (
    SELECT DISTINCT
        request_id,
        requested_at - INTERVAL 5 MINUTE AS due_by,
        try_cast(split_part(request_path, '/', 4) AS INTEGER) AS n
    FROM api_requests
    WHERE regexp_full_match(request_path, '/metrics/top/[0-9]+')
),
placed AS (
    SELECT request_id, n, window_end
    FROM asked ASOF JOIN (SELECT DISTINCT window_end FROM metrics_by_window) ON due_by >= window_end
)
SELECT request_id, top_rank, window_end, device_id, percentile95
FROM placed JOIN $ranked_results USING (window_end)
WHERE top_rank <= n
