import numpy as np

from tests.job_properties.outcome import Outcome, assert_proportion, auc, to_matrix

_ACCOUNTS_SQL = "(SELECT node_id, [f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13] AS x FROM chat_users)"
_CONTACTS_SQL = f"""(
    SELECT pair_id, is_chat, has_label(is_chat) AS labelled, a.x || b.x AS x
    FROM chat_pairs JOIN {_ACCOUNTS_SQL} a ON node1_id = a.node_id JOIN {_ACCOUNTS_SQL} b ON node2_id = b.node_id)"""
_WITH_LABELS_SQL = "SELECT * FROM result JOIN chat_pairs USING (pair_id) WHERE labelled"


def user_clusters(outcome: Outcome) -> None:
    outcome.has_columns(
        f"SELECT node_id, list_count(x) = 13 AS complete FROM {_ACCOUNTS_SQL}"
    )
    outcome.always(
        "if(complete, cluster_no BETWEEN 0 AND 3, coalesce(cluster_no, distance, centre[1]) IS NULL)"
    )
    rows = outcome.query(
        f"SELECT * FROM result NATURAL JOIN {_ACCOUNTS_SQL} WHERE complete"
    )
    points = to_matrix(rows.x, 13)
    centroids = to_matrix(rows.centre, 13)
    np.testing.assert_allclose(
        rows.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-9
    )
    assert rows.cluster_no.nunique() == min(4, len(np.unique(points, axis=0)))
    for indices in rows.groupby("cluster_no").indices.values():
        assert np.abs(centroids[indices] - points[indices].mean(axis=0)).max() < 0.1
        assert (
            np.linalg.norm(points - centroids[indices[0]], axis=1)
            >= rows.distance - 1e-9
        ).all()
    if len(rows) >= 100:
        outcome.exceeds(
            "explained",
            1 - (rows.distance**2).mean() / points.var(axis=0).sum(),
            0.4,
            True,
        )


def stratified_folds(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT pair_id, is_chat, count(*) OVER (PARTITION BY is_chat) AS class_size
        FROM chat_pairs WHERE is_chat IN (0, 1)""")
    outcome.always(
        "if(split = 'holdout', fold IS NULL, split = 'train' AND fold BETWEEN 0 AND 4)"
    )
    for _, class_rows in outcome.rows.sort_values("pair_id").groupby("is_chat"):
        assert (class_rows.split == "holdout").sum() == round(len(class_rows) / 5)
        assert (
            np.ptp(np.bincount(class_rows.fold.dropna().astype(int), minlength=5)) <= 1
        )
        assert_proportion(class_rows.split.head(len(class_rows) // 2) == "holdout", 0.2)


def balanced_shuffled_batches(outcome: Outcome) -> None:
    outcome.always(
        "a.is_chat = b.is_chat", "result a LEFT JOIN chat_pairs b USING (pair_id)"
    )
    n_positive, n_negative = (
        outcome.value(f"SELECT count(*) FROM chat_pairs WHERE is_chat = {n}")
        for n in (1, 0)
    )
    rows = outcome.rows.sort_values("row_no")
    assert rows.pair_id.is_unique and rows.is_chat.sum() == n_positive
    assert rows.row_no.tolist() == list(range(n_positive + min(n_positive, n_negative)))
    outcome.always("batch_no = row_no // 32")
    if n_positive:
        assert_proportion(
            rows.is_chat.head(len(rows) // 2) == 1, n_positive / len(rows)
        )


def shuffle_augmentation(outcome: Outcome) -> None:
    outcome.has_columns(
        f"""
        SELECT pair_id, unnest(range(2 + is_chat))::INT AS copy_no, is_chat FROM {_CONTACTS_SQL} WHERE labelled"""
    )
    rows = outcome.query(f"SELECT * FROM result NATURAL JOIN {_CONTACTS_SQL}")
    for (_, copy_no), group in rows.groupby(["is_chat", "copy_no"]):
        actual = to_matrix(group.features, 26)
        source = to_matrix(group.x, 26)
        if copy_no == 0:
            np.testing.assert_array_equal(actual, source)
            continue
        np.testing.assert_array_equal(np.sort(actual, axis=0), np.sort(source, axis=0))
        if len(group) >= 1000:
            assert np.abs(np.corrcoef(np.nan_to_num(actual).T) - np.eye(26)).max() < 0.2


def balanced_logistic_model(outcome: Outcome) -> None:
    outcome.has_columns(
        f"SELECT pair_id, labelled FROM {_CONTACTS_SQL} WHERE list_count(x) = 26"
    )
    rows = outcome.query(f"SELECT * FROM result NATURAL JOIN {_CONTACTS_SQL}")
    y = rows.is_chat[rows.labelled].to_numpy(int)
    if len(set(y)) < 2:
        outcome.always("score IS NULL")
        return
    design_matrix = np.column_stack([to_matrix(rows.x, 26), np.ones(len(rows))])
    x = design_matrix[rows.labelled]
    weight = len(y) / (2 * np.bincount(y)[y])
    coefficients = np.zeros(27)
    penalty = np.diag([1.0] * 26 + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * (weight * p * (1 - p))) @ x + penalty
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weight * (p - y)) + penalty @ coefficients
        )
    max_error = np.abs(
        rows.score - 1 / (1 + np.exp(-design_matrix @ coefficients))
    ).max()
    outcome.exceeds("digits", -np.log10(max_error + 1e-16), 6, True)


def neural_link_scores(outcome: Outcome) -> None:
    outcome.has_columns(f"SELECT pair_id, labelled FROM {_CONTACTS_SQL}")
    outcome.has_holdout(0.2)
    outcome.always("score BETWEEN 0 AND 1")
    valid = outcome.query(f"{_WITH_LABELS_SQL} AND split = 'valid'")
    outcome.exceeds("auc", auc(valid.is_chat, valid.score), 0.62, len(valid) >= 2000)


def forest_link_scores(outcome: Outcome) -> None:
    outcome.has_columns(f"SELECT pair_id, labelled FROM {_CONTACTS_SQL}")
    outcome.has_holdout(0.25)
    outcome.always("score BETWEEN 0 AND 1")
    outcome.always(
        "n = 1",
        f"(SELECT count(DISTINCT score) AS n FROM result NATURAL JOIN {_CONTACTS_SQL} GROUP BY x)",
    )
    rows = outcome.query(_WITH_LABELS_SQL)
    valid = rows[rows.split == "valid"]
    outcome.exceeds("auc", auc(valid.is_chat, valid.score), 0.57, len(rows) >= 10_000)


def chat_link_prediction(outcome: Outcome) -> None:
    outcome.has_columns(f"SELECT pair_id, labelled FROM {_CONTACTS_SQL}")
    outcome.always(
        "score BETWEEN 0 AND 1 AND if(labelled, fold BETWEEN 0 AND 6, fold IS NULL)"
    )
    rows = outcome.query(_WITH_LABELS_SQL)
    for _, class_rows in rows.groupby("is_chat"):
        assert np.ptp(np.bincount(class_rows.fold, minlength=7)) <= 1
    outcome.exceeds("auc", auc(rows.is_chat, rows.score), 0.62, len(rows) >= 10_000)
