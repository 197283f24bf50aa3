SELECT
    row_number() OVER (ORDER BY this.window_end DESC) AS recency,
    this.*,
    CASE WHEN isfinite(this.percentile95) AND isfinite(previous.percentile95)
        THEN this.percentile95 - previous.percentile95 END AS p95_change
FROM metrics_by_device AS this
LEFT JOIN metrics_by_device AS previous
    ON previous.device_id = this.device_id
    AND previous.window_end = this.window_end - INTERVAL 1 MINUTE
WHERE this.device_id = 'device-7'
