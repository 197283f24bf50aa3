-- Joined laterally: the event in the column `payload`, and the reason why it is unusable, if any.
SELECT
    body,
    CASE WHEN json_type(body, '$.deviceId') = 'VARCHAR' THEN body ->> '$.deviceId' END AS device_id,
    CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.timestamp' AS BIGINT) END AS event_ms,
    CASE WHEN json_type(body, '$.cpuUsage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(body ->> '$.cpuUsage' AS DOUBLE) END AS cpu_usage,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN device_id IS NULL THEN 'bad_device'
        WHEN (event_ms > 0 AND event_ms < 4000000000000) IS NOT TRUE THEN 'bad_timestamp'
        WHEN isfinite(cpu_usage) IS NOT TRUE THEN 'bad_usage'
    END AS reason
FROM (
    SELECT CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
        THEN try_cast(payload AS JSON) END AS body
)
