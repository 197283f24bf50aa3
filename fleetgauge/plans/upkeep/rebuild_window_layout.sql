SELECT
    make_timestamp(epoch_us(window_end))::DATE AS window_date,
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY device_id DESC) AS row_in_window,
    device_id, window_start, percentile95, last_updated
FROM metrics_by_device
