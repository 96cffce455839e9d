WITH lexicon AS (
    SELECT word, pos_label AS usual FROM word_tokens WHERE pos_label IS NOT NULL GROUP BY word, pos_label
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, pos_label) = 1
), classed AS (
    SELECT *, if(word IS NULL, 'SYM', coalesce(usual, 'NN')) AS pos
    FROM word_tokens LEFT JOIN lexicon USING (word)
), paired AS (
    SELECT *, lag(pos, 1, '') OVER (PARTITION BY doc_id, sent_id ORDER BY token_id) AS earlier FROM classed
), pieces AS (
    SELECT *, sum((NOT (earlier IN ('DT', 'JJ') AND pos IN ('JJ', 'NN')))::INT)
        OVER (PARTITION BY doc_id, sent_id ORDER BY token_id) AS piece_no
    FROM paired
)
SELECT token_id,
    if(bool_or(pos = 'NN') OVER piece, if(token_id = min(token_id) OVER piece, 'B', 'I'), 'O') AS chunk_tag,
    if(bool_or(pos = 'NN') OVER piece, count(*) OVER piece, 0)::INT AS chunk_length,
    if(pos = 'NN', if(earlier = 'NN', 'I', 'B'), 'O') AS run_tag
FROM pieces WINDOW piece AS (PARTITION BY doc_id, sent_id, piece_no)
