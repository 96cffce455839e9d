import numpy as np

from tests.job_properties.outcome import Outcome, auc

_SCORES_SQL = "(SELECT DISTINCT policy_id, model_name, score FROM policy_scores WHERE isfinite(score))"


def approximate_score_quantiles(outcome: Outcome) -> None:
    outcome.has_columns(
        f"""
        SELECT model_name, unnest(range(5, 100, 5))::INT AS pct, count(*) AS n FROM {_SCORES_SQL} GROUP BY 1"""
    )
    scores = (
        outcome.query(f"SELECT * FROM {_SCORES_SQL} ORDER BY score")
        .groupby("model_name")
        .score
    )
    for model, quantiles in outcome.rows.sort_values("pct").groupby("model_name"):
        left, right = (
            np.searchsorted(scores.get_group(model), quantiles.cut, side)
            for side in ("left", "right")
        )
        target_rank = quantiles.n * quantiles.pct / 100
        tolerance = 0.001 * quantiles.n + 1
        assert (
            (left < right)
            & (left <= target_rank + tolerance)
            & (right >= target_rank - tolerance)
        ).all()
        assert quantiles.cut.is_monotonic_increasing


def stacked_renewal_scores(outcome: Outcome) -> None:
    policies_sql = """(
        SELECT policy_id, max(renewal) FILTER (renewal IN (0, 1)) AS renews, renews IS NOT NULL AS labelled,
            count(DISTINCT model_name) FILTER (score BETWEEN 0 AND 1 AND model_name SIMILAR TO 'm[1-8]')::INT
                AS models_present
        FROM policy_scores GROUP BY policy_id)"""
    outcome.has_columns(f"SELECT * EXCLUDE (renews) FROM {policies_sql}")
    outcome.has_holdout(0.15)
    outcome.always(
        "forest BETWEEN 0 AND 1 AND abs(score - (forest + ridge + boosted) / 3) < 1e-12"
    )
    valid = outcome.query(
        f"SELECT * FROM result NATURAL JOIN {policies_sql} WHERE split = 'valid'"
    )
    outcome.exceeds(
        "auc", auc(valid.renews, valid.score), 0.64, outcome.rows.labelled.sum() >= 1000
    )
