"""Jobs that evaluate simple loan default models on a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from featureworks.functions.draws import random_split, early_stopping_holdout
from featureworks.functions.numbers import safe_divide, threshold
from featureworks.models.features import (
    FeatureSpace,
    feature_count,
    filter_splits,
    build_training_matrix,
)
from featureworks.models.learners import boosted_classifier, neural_classifier, predict
from featureworks.models.stopping import fit_network, stop_then_refit
from featureworks.operators.aggregates import aggregate, global_aggregate
from featureworks.operators.metrics import accuracy, confusion_matrix, roc_auc
from featureworks.operators.ordering import forward_fill
from featureworks.operators.profiling import missing_counts
from featureworks.operators.sampling import mark_undersampled
from featureworks.plans.loans.inputs import (
    IDS,
    LABEL,
    applicant_age,
    read_labelled_loans,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.workspace import materialize

_CREDIT_FEATURES = ["ltv", "bureau_score", "overdue_accounts", "inquiries"]


def holdout_accuracy_baseline(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the baseline accuracy of untuned boosted trees on a 33% holdout of the labelled loans."""
    out = JobOutput(spark, output_dir)
    feature_cols = [
        *_CREDIT_FEATURES,
        "disbursed_amount",
        "asset_cost",
        "accounts",
        "monthly_income",
    ]
    loans = read_labelled_loans(spark, input_dir).withColumnRenamed(LABEL, "actual")
    loans = loans.withColumn("split", random_split(IDS, {"test": 0.33, "train": 0.67}))
    features = FeatureSpace.fit(filter_splits(loans, "train"), feature_cols).for_trees()
    matrix = build_training_matrix(
        loans, IDS, features, "actual", classes=2, keep=["actual", "split"]
    )
    model, stopping_result = stop_then_refit(
        boosted_classifier(),
        filter_splits(matrix, "train"),
        [early_stopping_holdout(IDS)],
    )
    out.report("stopping", stopping_result.record())

    scored = out.scores(
        predict(model, matrix).withColumn("predicted", threshold("score"))
    )
    test_accuracy = global_aggregate(
        filter_splits(scored, "test"), accuracy("actual", "predicted")
    )
    return scored.select(
        *IDS, "actual", "split", "score", "predicted", test_accuracy.alias("accuracy")
    )


def _assign_balanced_splits(loans: DataFrame) -> DataFrame:
    """Hold out 25% as ``test``, undersample a class-balanced ``train`` split, and mark the rest ``unused``."""
    loans = loans.withColumn("split", random_split(IDS, {"test": 0.25, "unused": 0.75}))
    train_pool = mark_undersampled(
        filter_splits(loans, "unused"), IDS, LABEL, "sampled"
    )
    train_pool = train_pool.withColumn(
        "split", when(col("sampled"), "train").otherwise("unused")
    ).drop("sampled")
    return train_pool.unionByName(filter_splits(loans, "test"))


def applicant_risk_screening(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag high-risk applicants with a small neural network trained on a class-balanced sample."""
    out = JobOutput(spark, output_dir)
    emi_to_income = safe_divide(
        col("emi") + coalesce("existing_emi", lit(0)), "monthly_income"
    )
    loans = read_labelled_loans(spark, input_dir).withColumns(
        {"emi_to_income": emi_to_income, "age": applicant_age()}
    )
    out.report("missing_values", missing_counts(loans))

    numeric_cols = ["burden", "age", *_CREDIT_FEATURES]
    categorical_cols = ["employment_type"]
    loans = loans.withColumn("burden", emi_to_income).select(
        *IDS, LABEL, "emi_to_income", *numeric_cols, *categorical_cols
    )
    split_df = materialize(
        _assign_balanced_splits(
            materialize(forward_fill(loans, numeric_cols + categorical_cols, IDS))
        )
    )
    out.report(
        "positive_rate",
        aggregate(split_df, ["split"], {"rate": avg(LABEL), "n": count("*")}),
    )

    features = FeatureSpace.fit(
        filter_splits(split_df, "train"), numeric_cols, categorical_cols
    ).standardised()
    matrix = build_training_matrix(
        split_df,
        IDS,
        features,
        LABEL,
        classes=2,
        keep=[LABEL, "emi_to_income", "split"],
    )
    network = neural_classifier(feature_count(matrix), hidden=[6])
    model = fit_network(
        network, filter_splits(matrix, "train"), early_stopping_holdout(IDS)
    )
    scored = out.scores(
        predict(model, matrix).withColumn("flagged", threshold("score"))
    )
    out.report(
        "test_confusion",
        confusion_matrix(filter_splits(scored, "test"), LABEL, "flagged"),
    )
    out.report("test_auc", roc_auc(filter_splits(scored, "test"), LABEL, "score"))
    return scored.select(*IDS, "emi_to_income", "split", "score", "flagged")


JOBS = [holdout_accuracy_baseline, applicant_risk_screening]
