SELECT device_id, window_start, window_end, percentile95, last_updated
FROM $upserted_results
WHERE layout = 'by_device'
QUALIFY window_end = max(window_end) OVER (PARTITION BY device_id)
