SELECT layout, device_id, window_start, window_end, percentile95, last_updated
FROM $upserted_results
