"""Schemas, key columns and arrival-order columns for the tables and topics."""

MESSAGES_SCHEMA = (
    "message_id bigint, topic_partition int, received_at timestamp, "
    "message_key string, payload string"
)
READINGS_SCHEMA = (
    "reading_id bigint, topic_partition int, received_at timestamp, "
    "device_id string, event_ms bigint, cpu_usage double"
)
DEAD_LETTERS_SCHEMA = (
    "letter_id bigint, topic_partition int, received_at timestamp, payload string"
)
QUARANTINE_SCHEMA = "message_id bigint, topic_partition int, received_at timestamp, reason string, payload string"
METRICS_SCHEMA = (
    "device_id string, window_start timestamp, window_end timestamp, "
    "percentile95 double, last_updated timestamp"
)
METRIC_WRITES_SCHEMA = f"write_id bigint, written_at timestamp, {METRICS_SCHEMA}"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, request_path string, failure string"
)

EVENT_COLUMNS = ("device_id", "event_ms", "cpu_usage")
METRIC_COLUMNS = (
    "device_id",
    "window_start",
    "window_end",
    "percentile95",
    "last_updated",
)
METRIC_KEY = ("device_id", "window_end")
METRIC_VALUE_COLUMNS = ("window_start", "percentile95", "last_updated")

MESSAGE_ORDER = ("received_at", "message_id")
READING_ORDER = ("received_at", "reading_id")
WRITE_ORDER = ("written_at", "write_id")
