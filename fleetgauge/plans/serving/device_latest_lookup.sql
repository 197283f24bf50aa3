SELECT device_id, window_start, window_end, percentile95, last_updated
FROM $newest_results
WHERE device_id = 'device-7'
