WITH lexicon AS (
    SELECT word, pos_label AS usual FROM word_tokens WHERE pos_label IS NOT NULL GROUP BY word, pos_label
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, pos_label) = 1
), classed AS (
    SELECT *, if(word IS NULL, 'SYM', coalesce(usual, 'NN')) AS pos
    FROM word_tokens LEFT JOIN lexicon USING (word)
)
SELECT token_id, doc_id, pos, if(pos = 'NN', 'B-indications', 'O') AS first_tag,
    if(pos = 'NN' AND lead(pos) OVER (PARTITION BY doc_id ORDER BY token_id) = 'NN', 'I-indications', first_tag)
        AS final_tag
FROM classed WHERE doc_id NOT IN (SELECT doc_id FROM word_tokens WHERE tag_label IS NOT NULL)
