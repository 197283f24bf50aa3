WITH listed AS (
    SELECT *, epoch_us(window_end) // 60000000
        - row_number() OVER (PARTITION BY device_id ORDER BY window_end) AS run
    FROM $ranked_results
    WHERE top_rank <= 10
)
SELECT
    device_id,
    count(*) AS listed_windows,
    min(top_rank) AS best_rank,
    max(streak) AS longest_streak,
    min(window_end) AS first_listed,
    max(window_end) AS last_listed
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, run) AS streak FROM listed)
GROUP BY ALL
