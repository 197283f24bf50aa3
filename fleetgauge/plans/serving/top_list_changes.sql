WITH lists AS (SELECT * FROM $ranked_results WHERE top_rank <= 10),
successions AS (
    SELECT window_end, lag(window_end) OVER (ORDER BY window_end) AS previous_end
    FROM (SELECT DISTINCT window_end FROM metrics_by_window)
),
previous_lists AS (
    SELECT successions.window_end, device_id, top_rank
    FROM successions JOIN lists ON lists.window_end = previous_end
)
SELECT window_end, device_id, 'entered' AS change_type, top_rank
FROM lists ANTI JOIN previous_lists USING (window_end, device_id)
UNION ALL
SELECT window_end, device_id, 'left', top_rank
FROM previous_lists ANTI JOIN lists USING (window_end, device_id)
