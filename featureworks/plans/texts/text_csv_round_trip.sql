SELECT doc_id, length(nullif(text, ''))::INT AS text_length, sha256(nullif(text, '')) AS text_sha256,
    [part FOR part IN [lang, source] IF part IS NOT NULL] AS origin
FROM documents
