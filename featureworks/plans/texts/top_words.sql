WITH tokens AS (
    SELECT doc_id, regexp_replace(piece, '[^A-Za-z]', '', 'g') AS token
    FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS piece FROM documents)
    WHERE token <> ''
)
SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS place,
    token, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_documents
FROM tokens GROUP BY token ORDER BY place LIMIT 50
