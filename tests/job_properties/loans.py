from itertools import combinations

import numpy as np
import pandas as pd

from tests.dense_models import logistic_probabilities
from tests.job_properties.outcome import Outcome, assert_proportion, auc

_ALL_LOANS_SQL = "SELECT loan_id, has_label(loan_default) AS labelled FROM loans"
_WITH_LABELS_SQL = "SELECT result.*, loan_default FROM result JOIN loans USING (loan_id) WHERE loan_default IN (0, 1)"
_LABELLED_COUNT_SQL = "(SELECT count(*) FROM loans WHERE loan_default IN (0, 1))"


def _has_enough_labels(outcome: Outcome) -> bool:
    return outcome.value(_LABELLED_COUNT_SQL) >= 2000


def principal_components(outcome: Outcome) -> None:
    outcome.has_columns("SELECT loan_id FROM loans")
    rows = outcome.query("SELECT * FROM result JOIN loans USING (loan_id)").replace(
        [np.inf, -np.inf], np.nan
    )
    columns = "disbursed_amount asset_cost ltv bureau_score accounts current_balance sanctioned_amount"
    features = rows[[*columns.split(), "drawn_amount"]].astype(float)
    train = features[rows.loan_default.isin([0, 1])].dropna()
    if len(train) < 3:
        outcome.always("coalesce(pc1, pc2, share1, share2) IS NULL")
        return
    _, singular_values, components = np.linalg.svd(
        train - train.mean(), full_matrices=False
    )
    for number, component in enumerate(components[:2], start=1):
        expected = (
            (features - train.mean()).to_numpy()
            @ component
            * np.sign(max(component, key=abs))
        )
        np.testing.assert_allclose(rows[f"pc{number}"], expected, rtol=1e-8, atol=1e-5)
        np.testing.assert_allclose(
            rows[f"share{number}"],
            singular_values[number - 1] ** 2 / (singular_values**2).sum(),
        )


def repeated_holdouts(outcome: Outcome) -> None:
    outcome.has_columns(
        "SELECT loan_id, unnest(range(1, 6))::INT AS repeat_no FROM loans"
    )
    splits = outcome.rows.pivot(index="loan_id", columns="repeat_no", values="split")
    for repeat in splits:
        for split_name, fraction in {"train": 0.6, "valid": 0.2, "test": 0.2}.items():
            assert_proportion(splits[repeat] == split_name, fraction)
            assert_proportion(
                splits[repeat].head(len(splits) // 2) == split_name, fraction
            )
    for repeat_a, repeat_b in combinations(splits, 2):
        assert_proportion(
            (splits[repeat_a] == "test") & (splits[repeat_b] == "test"), 0.04
        )


def loan_default_scoring(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT loan_id, has_label(loan_default) AS labelled,
            finite(disbursed_amount) / nullif(finite(asset_cost), 0) AS ltv2,
            ltv2 / nullif(finite(ltv), 0) AS ltv_ratio
        FROM loans""")
    outcome.always(
        "score BETWEEN 0 AND 1 AND if(labelled, fold BETWEEN 0 AND 4, fold IS NULL)"
    )
    rows = outcome.query(_WITH_LABELS_SQL)
    for _, class_rows in rows.groupby("loan_default"):
        assert np.ptp(np.bincount(class_rows.fold, minlength=5)) <= 1
    outcome.exceeds(
        "auc", auc(rows.loan_default, rows.score), 0.59, _has_enough_labels(outcome)
    )


def holdout_accuracy_baseline(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT loan_id, loan_default AS actual,
            (SELECT avg((predicted = actual)::INT) FROM result WHERE split = 'test') AS accuracy
        FROM loans WHERE loan_default IN (0, 1)""")
    outcome.always("score BETWEEN 0 AND 1 AND predicted = (score > 0.5)::INT")
    assert_proportion(outcome.rows.split == "test", 0.33)
    test = outcome.rows[outcome.rows.split == "test"]
    outcome.exceeds(
        "auc", auc(test.actual, test.score), 0.55, _has_enough_labels(outcome)
    )
    outcome.exceeds("accuracy", test.accuracy.mean(), 0.7, _has_enough_labels(outcome))


def applicant_risk_screening(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT loan_id,
            (finite(emi) + coalesce(finite(existing_emi), 0)) / nullif(finite(monthly_income), 0)
                AS emi_to_income
        FROM loans WHERE loan_default IN (0, 1)""")
    outcome.always("score BETWEEN 0 AND 1 AND flagged = (score > 0.5)::INT")
    rows = outcome.query(_WITH_LABELS_SQL)
    assert_proportion(rows.split == "test", 0.25)
    test = rows[rows.split == "test"]
    non_test = rows[rows.split != "test"]
    train = rows[rows.split == "train"]
    n_defaults = non_test.loan_default.sum()
    assert train.loan_default.sum() == n_defaults
    assert len(train) == n_defaults + min(n_defaults, len(non_test) - n_defaults)
    outcome.exceeds(
        "auc", auc(test.loan_default, test.score), 0.57, _has_enough_labels(outcome)
    )


def stacked_default_scores(outcome: Outcome) -> None:
    outcome.has_columns("SELECT loan_id FROM loans")
    outcome.has_holdout(
        0.2, labelled=f"loan_id IN (SELECT loan_id FROM ({_WITH_LABELS_SQL}))"
    )
    outcome.always("COLUMNS('logistic|naive_bayes|forest|score') BETWEEN 0 AND 1")
    valid = outcome.query(f"{_WITH_LABELS_SQL} AND split = 'valid'")
    outcome.exceeds(
        "auc", auc(valid.loan_default, valid.score), 0.6, _has_enough_labels(outcome)
    )


def blended_risk_scoring(outcome: Outcome) -> None:
    outcome.has_columns(_ALL_LOANS_SQL)
    outcome.has_columns("""
        SELECT loan_id, mixed / max(mixed) OVER (PARTITION BY labelled) AS score
        FROM (SELECT *, 0.6 * score_a + 0.85 * score_b AS mixed FROM result)""")
    outcome.always("score_a BETWEEN 0 AND 1 AND score_b BETWEEN 0 AND 1")
    rows = outcome.query(_WITH_LABELS_SQL)
    outcome.exceeds(
        "auc", auc(rows.loan_default, rows.score), 0.65, _has_enough_labels(outcome)
    )
    outcome.exceeds(
        "lead",
        rows.score_a.mean() - rows.score_b.mean(),
        0,
        _has_enough_labels(outcome),
    )


def tuned_default_labels(outcome: Outcome) -> None:
    outcome.has_columns(_ALL_LOANS_SQL)
    outcome.has_holdout(0.15)
    outcome.has_searched(settings=10, folds=4)
    outcome.always("score BETWEEN 0 AND 1 AND predicted = (score >= 0.5)::INT")
    valid = outcome.query(f"{_WITH_LABELS_SQL} AND split = 'valid'")
    outcome.exceeds(
        "auc", auc(valid.loan_default, valid.score), 0.56, _has_enough_labels(outcome)
    )


def renewal_incentive_plan(outcome: Outcome) -> None:
    outcome.has_columns(
        "SELECT loan_id, finite(disbursed_amount) / 5 AS premium FROM loans"
    )
    outcome.has_columns("""
        WITH offers AS (SELECT *, unnest(range(0, 300, 10))::INT AS i FROM result),
        valued AS (SELECT *, 0.2 * (1 - exp(-10 * (1 - exp(-i / 400)) / 5)) AS dp FROM offers)
        SELECT loan_id, first(i ORDER BY p * (1 + dp) * premium - i DESC, i) AS incentive
        FROM valued WHERE dp < 1 - p OR i = 0 GROUP BY loan_id""")
    outcome.always("p BETWEEN 0 AND 1")
    rows = outcome.query(_WITH_LABELS_SQL)
    outcome.exceeds(
        "auc", auc(1 - rows.loan_default, rows.p), 0.65, _has_enough_labels(outcome)
    )


def fold_feature_importance(outcome: Outcome) -> None:
    assert len(outcome.rows) == 40
    outcome.has_columns("""
        SELECT fold, feature, avg(gain_share) OVER (PARTITION BY feature) AS mean_gain_share,
            dense_rank() OVER (ORDER BY result.mean_gain_share DESC, feature)::INT AS place
        FROM result""")
    outcome.always("gain_share >= 0 AND (n_splits > 0 OR gain_share = 0)")
    fold_totals_sql = "(SELECT sum(gain_share) AS gain, sum(n_splits) AS splits FROM result GROUP BY fold)"
    outcome.always("splits = 0 OR abs(gain - 1) < 1e-9", fold_totals_sql)
    ranks = outcome.rows.groupby("feature").place.first()
    rank_gap = (
        ranks[["tax_id_flag", "voter_id_flag"]].min()
        - ranks[["ltv", "bureau_score"]].max()
    )
    outcome.exceeds("lead", rank_gap, 0, _has_enough_labels(outcome))


def bayes_search_trials(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT range::INT AS trial_no, if(range <= 15, 'random', 'guided') AS phase, {_LABELLED_COUNT_SQL} AS n
        FROM range(1, 26)""")
    outcome.has_columns("""
        SELECT trial_no, list_avg(fold_auc) AS mean_auc,
            row_number() OVER (ORDER BY result.mean_auc DESC, trial_no) = 1 AS is_best
        FROM result""")
    outcome.always("""
        leaves BETWEEN 10 AND 18 AND feature_share BETWEEN 0.3 AND 0.7 AND min_leaf_rows BETWEEN 70 AND 90
        AND learning_rate BETWEEN 0.06 AND 0.1 AND len(fold_auc) = 4""")
    assert not outcome.rows.duplicated(
        ["leaves", "feature_share", "min_leaf_rows", "learning_rate"]
    ).any()
    outcome.exceeds(
        "auc", outcome.rows.mean_auc.max(), 0.6, _has_enough_labels(outcome)
    )


def model_leaderboard(outcome: Outcome) -> None:
    assert set(outcome.rows.family) == {
        "boosted_trees",
        "random_forest",
        "logistic",
        "neural_network",
    }
    outcome.has_columns(f"""
        SELECT family, {_LABELLED_COUNT_SQL} AS n_labelled,
            row_number() OVER (ORDER BY valid_auc DESC, family)::INT AS place
        FROM result""")
    assert (
        outcome.rows.models_tried.min() >= 1 and outcome.rows.models_tried.sum() <= 10
    )
    best_model = outcome.rows[outcome.rows.place == 1].iloc[0]
    outcome.exceeds(
        "valid_auc", best_model.valid_auc, 0.58, _has_enough_labels(outcome)
    )
    outcome.exceeds("test_auc", best_model.test_auc, 0.58, _has_enough_labels(outcome))


def cross_validated_stopping(outcome: Outcome) -> None:
    rounds = outcome.rows.sort_values("round_no", ignore_index=True)
    assert rounds.round_no.tolist() == list(range(1, len(rounds) + 1))
    assert (
        rounds.index[rounds.is_best].tolist()
        == [rounds.mean_auc.idxmax()]
        == [len(rounds) - 31]
    )
    outcome.always(
        f"""
        n = {_LABELLED_COUNT_SQL} AND len(fold_auc) = 4
        AND abs(mean_auc - list_avg(fold_auc)) + abs(std_auc - list_stddev_pop(fold_auc)) < 1e-12"""
    )
    outcome.exceeds(
        "auc",
        rounds.mean_auc.max(),
        max(0.65, rounds.mean_auc[0]),
        _has_enough_labels(outcome),
    )
    assert rounds.mean_auc.max() < 0.8
    assert (
        len(pd.read_parquet(outcome.run / "best/model/treesMetadata"))
        == len(rounds) - 30
    )


def wide_category_default_model(outcome: Outcome) -> None:
    """Check the scores against the optimality condition: each coefficient equals ``sum(residual * feature)``."""
    id_cols = [
        "branch_id",
        "supplier_id",
        "manufacturer_id",
        "state_id",
        "pincode_id",
        "employee_id",
    ]
    known_exprs = [
        f"({name} IS NOT NULL AND bool_or(labelled) OVER (PARTITION BY {name}))::INT"
        for name in id_cols
    ]
    outcome.has_columns(
        f"""
        SELECT loan_id, has_label(loan_default) AS labelled, {" + ".join(known_exprs)} AS known_levels FROM loans"""
    )
    rows = outcome.query("SELECT * FROM result JOIN loans USING (loan_id)").replace(
        [np.inf, -np.inf], np.nan
    )
    residual = (rows.loan_default - rows.score).where(rows.labelled, 0)
    numeric_df = rows[["ltv", "bureau_score", "overdue_accounts", "inquiries"]]
    z = (
        (numeric_df - numeric_df[rows.labelled].mean())
        / numeric_df[rows.labelled].std(ddof=0)
    ).fillna(0)
    category_effects = sum(
        residual.groupby(rows[name]).transform("sum").fillna(0) for name in id_cols
    )
    numeric_logits = np.log(rows.score / (1 - rows.score)) - category_effects
    coefficients, (sum_squared_error,), *_ = np.linalg.lstsq(
        z.assign(intercept=1), numeric_logits
    )
    assert abs(residual.sum()) < 1e-2 and (sum_squared_error / len(rows)) ** 0.5 < 1e-2
    np.testing.assert_allclose(coefficients[:-1], residual @ z, atol=1e-2)


def nested_encoding_default_scores(outcome: Outcome) -> None:
    outcome.has_columns(
        f"SELECT *, if(labelled, (loan_id % 5 + 5) % 5, NULL)::INT AS fold FROM ({_ALL_LOANS_SQL})"
    )
    rows = outcome.query("SELECT * FROM result JOIN loans USING (loan_id)").replace(
        [np.inf, -np.inf], np.nan
    )

    def encode(df: pd.DataFrame, fit_df: pd.DataFrame) -> np.ndarray:
        prior = fit_df.loan_default.mean()
        totals = {
            col: fit_df.groupby(col).loan_default.agg(["sum", "count"])
            for col in ["pincode_id", "employee_id"]
        }
        means = [
            df[col].map((agg["sum"] + 5 * prior) / (agg["count"] + 5)).fillna(prior)
            for col, agg in totals.items()
        ]
        return np.column_stack(
            [
                *means,
                df[["ltv", "bureau_score", "overdue_accounts", "inquiries"]].fillna(0),
            ]
        )

    expected = np.zeros(len(rows))
    for holdout_fold in range(5):
        train = rows[rows.labelled & (rows.fold != holdout_fold)].sort_values("fold")
        x_train = np.vstack(
            [
                encode(fold_df, train[train.fold != fold])
                for fold, fold_df in train.groupby("fold")
            ]
        )
        unseen = ~rows.labelled | (rows.fold == holdout_fold)
        expected[unseen] += logistic_probabilities(
            x_train, train.loan_default.to_numpy(), encode(rows[unseen], train)
        )
    np.testing.assert_allclose(
        rows.score, expected / np.where(rows.labelled, 1, 5), atol=1e-6
    )
