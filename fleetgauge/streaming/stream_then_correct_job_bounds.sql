WITH placed AS (
    SELECT
        *,
        (event_ms // 60000 + unnest(range(1, 31))) * 60000 AS end_ms,
        (clock_ms >= (event_ms // 60000 + 40) * 60000) IS TRUE AS is_letter
    FROM $valid_messages
),
judged AS (SELECT *, (clock_ms >= end_ms + 600000) IS NOT TRUE AS is_streamed FROM placed),
corrected AS (
    SELECT
        device_id,
        end_ms,
        count(*) FILTER (is_streamed) AS streamed_count,
        count(*) FILTER (is_letter) AS letter_count,
        list_sort(if(letter_count > 0, list(cpu_usage), list(cpu_usage) FILTER (is_streamed)))
            AS sorted
    FROM judged
    WHERE end_ms + 300000 <= (SELECT max(event_ms) FROM placed)
    GROUP BY device_id, end_ms
    HAVING streamed_count + letter_count > 0
)
SELECT
    device_id,
    to_timestamp(end_ms // 1000 - 1800) AS window_start,
    to_timestamp(end_ms // 1000) AS window_end,
    streamed_count,
    letter_count,
    sample_count,
    percentile95_low,
    percentile95_high
FROM corrected, $p95_of_sorted
