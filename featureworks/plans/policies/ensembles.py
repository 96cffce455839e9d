"""Ensembles that combine several models' scores into one score per policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from featureworks.functions.columns import binary_label, alias_columns, total
from featureworks.functions.draws import holdout_split, early_stopping_holdout
from featureworks.functions.numbers import flag, threshold
from featureworks.models.features import (
    FeatureSpace,
    is_labelled,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_regressor, fit, predict, random_forest
from featureworks.models.linear import least_squares, moments
from featureworks.models.stopping import stop_then_refit
from featureworks.operators.aggregates import aggregate
from featureworks.operators.ensembles import blend, rescale_by_max, side_by_side
from featureworks.operators.metrics import roc_auc
from featureworks.operators.missing import fill_constants
from featureworks.operators.ordering import with_rank
from featureworks.parallel import parallel_map
from featureworks.plans.policies.inputs import IDS, read_raw_scores, valid_score
from featureworks.sources.batch_table import BatchTable
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize

_MODELS = [f"m{number}" for number in range(1, 9)]
_LARGE_PREMIUM = 10_000


def score_blend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute equal-weight, weighted, rescaled and premium-segmented score blends from the first three models."""
    out = JobOutput(spark, output_dir)
    aggregations = side_by_side("model_name", "score", _MODELS[:3]) | {
        "premium": F.max("premium")
    }
    policies = materialize(
        aggregate(read_raw_scores(spark, input_dir), IDS, aggregations)
    )
    even_blend = blend({"m1": 0.5, "m2": 0.5})
    weighted_blend = blend({"m1": 0.6, "m2": 0.5})
    large_premium_blend = blend({"m1": 0.3, "m2": 0.35, "m3": 0.35})
    blend_cols = {
        "even_blend": even_blend,
        "weighted_blend": weighted_blend,
        "flagged": threshold(weighted_blend),
        "rescaled_blend": blend({"m1": 0.6, "m2": 0.85}),
        "segment_blend": when(
            col("premium") >= _LARGE_PREMIUM, large_premium_blend
        ).otherwise(even_blend),
    }
    blended = rescale_by_max(
        policies.select(*IDS, *alias_columns(blend_cols)), "rescaled_blend"
    )
    out.csv("blends", blended)
    return blended


def submission_fill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the submission for unlabelled policies by upserting scores from ``m2``, then from ``m1``.

    The submission is a persisted table and each batch is merged only once, so reruns are idempotent.
    """
    out = JobOutput(spark, output_dir)
    raw_scores = read_raw_scores(spark, input_dir)
    ddl = "policy_id bigint, line_no bigint, score double, filled_by string"
    submission = BatchTable(spark, out.state("submission"), ddl, keys=IDS)
    if not submission.has(0):
        unlabelled = aggregate(raw_scores, IDS, {"labels": count("renewal")}).where(
            "labels = 0"
        )
        numbered_policies = with_rank(materialize(unlabelled), "line_no", IDS, start=1)
        submission.write(
            0,
            numbered_policies.withColumns(
                {"score": lit(None), "filled_by": lit("missing")}
            ),
        )

    template = submission.read().select(*IDS, "line_no")
    for batch_id, model_name in enumerate(["m2", "m1"], start=1):
        valid_scores = raw_scores.where(
            (col("model_name") == model_name) & valid_score().isNotNull()
        )
        batch = valid_scores.select(
            *IDS, "score", col("model_name").alias("filled_by")
        ).distinct()
        submission.write(batch_id, template.join(batch, IDS))

    submission_df = out.table("lines", submission.read())
    out.report(
        "ids_without_score", submission_df.where(col("score").isNull()).select(*IDS)
    )
    out.csv("submission", submission_df.select(*IDS, "score"), order_by=IDS)
    return submission_df


def stacked_renewal_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average random forest, ridge and boosted tree meta-models trained on the eight base models' scores."""
    out = JobOutput(spark, output_dir)
    aggregations = side_by_side("model_name", valid_score(), _MODELS) | {
        "renewal": F.max(binary_label("renewal"))
    }
    derived_cols = {
        "models_present": total(flag(col(name).isNotNull()) for name in _MODELS),
        "split": holdout_split(IDS, "renewal", valid_share=0.15),
    }
    policies = materialize(
        aggregate(read_raw_scores(spark, input_dir), IDS, aggregations).withColumns(
            derived_cols
        )
    )
    feature_space = FeatureSpace.fit(filter_splits(policies, "train"), _MODELS)
    policies = fill_constants(
        policies,
        {name: scale.mean or 0.0 for name, scale in feature_space.scales.items()},
    )
    ridge = least_squares(
        moments(filter_splits(policies, "train"), [*_MODELS, "renewal"]), l2=1.0
    )
    policies = policies.withColumn("ridge", coalesce(ridge.prediction, lit(0.5)))

    matrix = build_training_matrix(
        policies,
        IDS,
        feature_space.for_trees(),
        "renewal",
        keep=[*derived_cols, "ridge"],
    )
    fit_fns = [
        lambda train_df: fit(
            random_forest(trees=100, max_depth=7, min_leaf_rows=50), train_df
        ),
        lambda train_df: stop_then_refit(
            boosted_regressor(max_depth=2), train_df, [early_stopping_holdout(IDS)]
        )[0],
    ]
    forest, boosted = parallel_map(
        lambda fit_fn: fit_fn(filter_splits(matrix, "train")), fit_fns
    )
    prediction_cols = ["forest", "ridge", "boosted"]
    scored = predict(boosted, predict(forest, matrix, "forest"), "boosted")
    scored = out.scores(
        scored.withColumn(
            "score", total(map(col, prediction_cols)) / len(prediction_cols)
        )
    )

    validation_df = filter_splits(scored, "valid").unpivot(
        "label", [*prediction_cols, "score"], "model", "value"
    )
    out.report("valid_auc", roc_auc(validation_df, "label", "value", by=["model"]))
    out.csv("predictions", filter_splits(scored, "test").select(*IDS, "score"))
    return scored.select(*IDS, is_labelled(), *derived_cols, *prediction_cols, "score")


JOBS = [score_blend, submission_fill, stacked_renewal_scores]
