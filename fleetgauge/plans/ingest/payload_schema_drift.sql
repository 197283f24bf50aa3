WITH parsed AS (SELECT message_id, received_at, body FROM device_messages, $event_of_payload),
members AS (
    SELECT DISTINCT ON (message_id, member.key)
        received_at,
        member.key AS member_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM parsed, json_each(body) AS member
    UNION ALL
    SELECT received_at, '', 'malformed' FROM parsed WHERE body IS NULL
)
SELECT
    member_name,
    json_type,
    count(*) AS message_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM members
GROUP BY ALL
