WITH tokens AS (
    SELECT doc_id, regexp_replace(piece, '[^A-Za-z]', '', 'g') AS token
    FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \t\n\v\f\r]+')) AS piece FROM documents)
    WHERE token <> ''
), counts AS (
    SELECT token, sum(toxic) + 0.5 AS in_toxic, sum(1 - toxic) + 0.5 AS in_harmless
    FROM tokens JOIN labels USING (doc_id) WHERE toxic IN (0, 1) GROUP BY token
), weights AS (
    SELECT token, ln((in_toxic / sum(in_toxic) OVER ()) / (in_harmless / sum(in_harmless) OVER ())) AS weight
    FROM counts
)
SELECT doc_id, count(weight) AS known_tokens, coalesce(sum(weight), 0) AS log_odds,
    (log_odds > 0)::INT AS predicted
FROM documents LEFT JOIN tokens USING (doc_id) LEFT JOIN weights USING (token) GROUP BY doc_id
