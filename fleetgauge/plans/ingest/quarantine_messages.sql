SELECT message_id, topic_partition, received_at, reason, payload
FROM device_messages, $event_of_payload
WHERE reason IS NOT NULL
