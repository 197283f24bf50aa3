SELECT
    window_end,
    (row_number() OVER (
        PARTITION BY window_end ORDER BY percentile95 DESC, device_id DESC
    ))::INTEGER AS top_rank,
    device_id,
    percentile95
FROM $upserted_results
WHERE layout = 'by_window' AND percentile95 IS NOT NULL
QUALIFY top_rank <= 10
