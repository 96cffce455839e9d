WITH tokens AS (
    SELECT doc_id, regexp_replace(piece, '[^A-Za-z]', '', 'g') AS token
    FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS piece FROM documents)
    WHERE token <> ''
), lemmas AS (
    SELECT doc_id, token, if(
        length(token) >= 4 AND token LIKE '%s' AND token[:-2] IN (SELECT token FROM tokens), token[:-2], token
    ) AS lemma
    FROM tokens
)
SELECT lemma, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_documents,
    count(DISTINCT token)::INT AS n_forms, row_number() OVER (ORDER BY count(*) DESC, lemma) AS place
FROM lemmas GROUP BY lemma
