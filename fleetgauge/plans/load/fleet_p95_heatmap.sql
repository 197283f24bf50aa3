SELECT
    window_end,
    band_start::INTEGER AS band_start,
    count(*) FILTER (
        (percentile95 >= band_start OR band_start = 0)
        AND (percentile95 < band_start + 10 OR band_start = 90)
    ) AS device_count,
    device_count / count(*) AS device_share
FROM (SELECT *, unnest(range(0, 100, 10)) AS band_start FROM metrics_by_window)
WHERE isfinite(percentile95)
GROUP BY window_end, band_start
