-- The usable messages, each with the largest event time among those that arrived before it.
SELECT
    * EXCLUDE (payload, body, reason),
    max(event_ms) OVER (
        ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock_ms
FROM device_messages, $event_of_payload
WHERE reason IS NULL
