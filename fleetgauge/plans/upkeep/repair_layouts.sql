WITH copies AS (
    SELECT *, row_number() OVER (ORDER BY last_updated DESC NULLS LAST, layout) AS precedence
    FROM (
        SELECT 'by_device' AS layout, * FROM metrics_by_device
        UNION ALL BY NAME
        SELECT 'by_window' AS layout, * FROM metrics_by_window
    )
),
agreed AS (
    SELECT
        device_id,
        arg_min(window_start, precedence) FILTER (window_start IS NOT NULL) AS window_start,
        window_end,
        arg_min(percentile95, precedence) FILTER (percentile95 IS NOT NULL) AS percentile95,
        max(last_updated) AS last_updated
    FROM copies
    GROUP BY device_id, window_end
)
SELECT
    agreed.*,
    count(*) FILTER (layout = 'by_device') = 0 AS fix_by_device,
    count(*) FILTER (layout = 'by_window') = 0 AS fix_by_window
FROM agreed
LEFT JOIN copies
    ON copies.device_id = agreed.device_id
    AND copies.window_end = agreed.window_end
    AND copies.window_start IS NOT DISTINCT FROM agreed.window_start
    AND copies.percentile95 IS NOT DISTINCT FROM agreed.percentile95
    AND copies.last_updated IS NOT DISTINCT FROM agreed.last_updated
GROUP BY ALL
