-- The distinct usable events among the dead letters.
SELECT
    device_id,
    event_ms,
    cpu_usage,
    count(*) AS delivery_count,
    first(letter_id ORDER BY received_at, letter_id) AS first_letter_id,
    min(received_at) AS first_received_at
FROM late_messages, $event_of_payload
WHERE reason IS NULL
GROUP BY ALL
