SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER copies = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (
    PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
