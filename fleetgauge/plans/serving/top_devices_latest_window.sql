SELECT *
FROM $ranked_results
WHERE top_rank <= 10 AND window_end = (SELECT max(window_end) FROM metrics_by_window)
