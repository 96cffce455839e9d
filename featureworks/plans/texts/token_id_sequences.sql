WITH split AS (
    SELECT doc_id, [
        regexp_replace(piece, '[^A-Za-z]', '', 'g') FOR piece IN
        regexp_extract_all(regexp_replace(coalesce(text, ''), '[[:punct:]]', '', 'g'), '[^ \t\n\v\f\r]+')
    ] AS tokens
    FROM documents
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) - 40 AS token_id
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM split WHERE doc_id IN (SELECT doc_id FROM labels))
    WHERE token NOT IN (
        '', 'user', 'a', 'and', 'as', 'by', 'for', 'in', 'is', 'it', 'of', 'on', 'that', 'the', 'to', 'was', 'with'
    )
    QUALIFY token_id > 0
), slots AS (
    SELECT doc_id, len(tokens)::INT AS n_tokens, unnest(range(18)) AS place, unnest(tokens[:18]) AS token
    FROM split
)
SELECT doc_id, n_tokens, list(coalesce(token_id, 0) ORDER BY place) AS token_ids
FROM slots LEFT JOIN vocabulary USING (token) GROUP BY doc_id, n_tokens
