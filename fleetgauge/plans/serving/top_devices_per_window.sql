SELECT window_end, top_rank, device_id, percentile95
FROM $ranked_results
WHERE top_rank <= 10
