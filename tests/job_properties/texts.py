import re
from collections import Counter

import numpy as np

from tests.dense_models import count_matrix, logistic_probabilities
from tests.job_properties.outcome import Outcome, assert_proportion, auc


def text_label_prediction(outcome: Outcome) -> None:
    outcome.has_columns(r"""
        SELECT doc_id, has_label(toxic) AS labelled,
            len(regexp_extract_all(coalesce(text, ''), '[A-Za-z][^ \t\n\v\f\r]*'))::INT AS n_tokens
        FROM documents LEFT JOIN labels USING (doc_id)""")
    outcome.always(
        "score BETWEEN 0 AND 1 AND predicted = (score > 0.5)::INT AND (labelled OR valid_score IS NULL)"
    )
    score_range_sql = "(SELECT max(score) - min(score) AS gap FROM result JOIN documents USING (doc_id) GROUP BY text)"
    outcome.always("gap < 1e-12", score_range_sql)
    rows = outcome.query(
        "SELECT * FROM result JOIN labels USING (doc_id) WHERE labelled"
    )
    assert_proportion(rows.valid_score.isna(), 0.85**5)
    valid = rows.dropna(subset="valid_score")
    outcome.exceeds("auc", auc(valid.toxic, valid.valid_score), 0.6, len(rows) >= 300)


def tagger_vote(outcome: Outcome) -> None:
    outcome.has_columns("""
        WITH lexicon AS (
            SELECT word, pos_label AS usual FROM word_tokens WHERE pos_label IS NOT NULL GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, pos_label) = 1
        )
        SELECT token_id, if(word IS NOT NULL AND coalesce(usual, 'NN') = 'NN', 'B-indications', 'O') AS noun_tag
        FROM word_tokens LEFT JOIN lexicon USING (word)""")
    outcome.always(
        """
        model_tag IN ('O', 'B-indications', 'I-indications')
        AND voted_tag = if(noun_tag = model_tag AND noun_tag = 'B-indications', noun_tag, 'O')"""
    )
    doc_splits_sql = """(
        SELECT count(DISTINCT split) AS splits, min(split) AS split, count(tag_label) AS tags
        FROM result JOIN word_tokens USING (token_id) GROUP BY doc_id)"""
    outcome.always("splits = 1 AND (split = 'test') = (tags = 0)", doc_splits_sql)
    assert_proportion(
        outcome.query(f"SELECT split FROM {doc_splits_sql} WHERE tags > 0").split
        == "valid",
        0.2,
    )
    valid = outcome.query(
        "SELECT * FROM result JOIN word_tokens USING (token_id) WHERE split = 'valid'"
    )
    y_true = valid.tag_label == "B-indications"
    y_pred = valid.voted_tag == "B-indications"
    f1 = 2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1)
    outcome.exceeds(
        "f1",
        f1,
        0.35,
        outcome.value("SELECT count(tag_label) FROM word_tokens") >= 10_000,
    )


def logistic_text_model(outcome: Outcome) -> None:
    outcome.has_columns(
        "SELECT doc_id, has_label(toxic) AS labelled FROM documents LEFT JOIN labels USING (doc_id)"
    )
    outcome.always("score BETWEEN 0 AND 1 AND predicted = (score > 0.1)::INT")
    rows = outcome.query(
        "SELECT * FROM result JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    )
    tokens = [
        Counter(re.sub("[^A-Za-z \t-\r]", "", text).split())
        for text in rows.text.fillna("")
    ]
    vocabulary = {
        word
        for doc_tokens, labelled in zip(tokens, rows.labelled)
        if labelled
        for word in doc_tokens
    }
    counts = count_matrix(
        tokens,
        vocabulary - set("a and as by for in is it of on that the to was with".split()),
    )
    np.testing.assert_array_equal(rows.known_tokens, counts.sum(axis=1))
    expected = logistic_probabilities(
        counts[rows.labelled], rows.toxic[rows.labelled].to_numpy(), counts
    )
    np.testing.assert_allclose(rows.score, expected, atol=0.004)
    assert sorted(record["holdout"] for record in outcome.report("holdout_f1")) == list(
        range(5)
    )
