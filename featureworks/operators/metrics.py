"""Model evaluation metrics.

Most are aggregate expressions to pass to ``aggregate`` with any grouping; they skip rows with a null
label or prediction. The ROC metrics require sorting, so they take a DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from featureworks.functions.columns import (
    ColumnLike,
    all_not_null,
    binary_label,
    col,
    cols,
    finite,
    alias_columns,
)
from featureworks.functions.numbers import clip, safe_divide
from featureworks.operators.aggregates import (
    aggregate,
    distinct_levels,
    group_lookup,
    has_multiple_values,
)
from featureworks.operators.joins import enrich
from featureworks.operators.ordering import OrderedRows
from featureworks.sources.workspace import materialize, create_small_dataframe

_MIN_PROBABILITY = 1e-15
_MAX_CLASSES = 1000
_CONFUSION_KEYS = ["actual", "predicted"]


def regression_metrics(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Return aggregates ``n``, ``mean_residual``, ``mse``, ``rmse`` and ``r2`` (null if ``actual`` is constant)."""
    residual = col(actual) - col(predicted)
    scored_actual = when(residual.isNotNull(), col(actual))
    mse = avg(residual * residual)
    return {
        "n": count(residual),
        "mean_residual": avg(residual),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(
            has_multiple_values(scored_actual),
            1 - safe_divide(mse, var_pop(scored_actual)),
        ),
    }


def percentage_error(actual: ColumnLike, predicted: ColumnLike) -> dict[str, Column]:
    """Return aggregates ``mape``, which skips actual values of zero, and ``zero_actuals``, which counts them."""
    residual = col(actual) - col(predicted)
    return {
        "mape": 100 * avg(F.abs(safe_divide(residual, actual))),
        "zero_actuals": count_if(residual.isNotNull() & (col(actual) == 0)),
    }


def weighted_squared_error(
    actual: ColumnLike,
    predicted: ColumnLike,
    base: float = 1.7,
    decay_start: float = 3,
    decay_scale: float = 5,
) -> Column:
    """Return a mean squared error aggregate whose weights decay for actual values above ``decay_start``."""
    residual = col(actual) - col(predicted)
    excess = (col(actual) - decay_start) / decay_scale
    softplus = greatest(excess, lit(0)) + log1p(exp(-F.abs(excess)))
    return avg(residual * residual * F.pow(base, -softplus))


def accuracy(label: ColumnLike, predicted: ColumnLike) -> Column:
    return avg((col(label) == col(predicted)).cast("double"))


def classification_metrics(
    label: ColumnLike, predicted: ColumnLike
) -> dict[str, Column]:
    """Return aggregates for the confusion counts, accuracy, precision, recall and F1 of a 0/1 prediction."""
    tp, fp, fn, tn = (
        count_if((col(label) == actual_class) & (col(predicted) == predicted_class))
        for actual_class, predicted_class in [(1, 1), (0, 1), (1, 0), (0, 0)]
    )
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision_pos": safe_divide(tp, tp + fp),
        "recall_pos": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def multiclass_log_loss(class_index: ColumnLike, probabilities: ColumnLike) -> Column:
    """Return a cross-entropy aggregate, given the true class's 0-based index into an array of probabilities."""
    true_class_probability = get(col(probabilities), col(class_index).cast("int"))
    return avg(-log(clip(true_class_probability, _MIN_PROBABILITY)))


def log_loss(label: ColumnLike, score: ColumnLike) -> Column:
    """Return a binary cross-entropy aggregate, where ``score`` is the probability of class 1."""
    return multiclass_log_loss(label, array(1 - col(score), col(score)))


def confusion_counts(
    df: DataFrame, label: ColumnLike, predicted: ColumnLike
) -> DataFrame:
    """Return the row count ``n`` per observed (``actual``, ``predicted``) pair, for any number of classes."""
    pairs = df.select(
        *alias_columns({"actual": label, "predicted": predicted})
    ).dropna()
    return aggregate(pairs, _CONFUSION_KEYS, {"n": count("*")})


def confusion_matrix(
    df: DataFrame, label: ColumnLike, predicted: ColumnLike
) -> DataFrame:
    """Return ``confusion_counts`` with empty cells as 0. Limited to 1,000 classes, as the size grows quadratically."""
    counts = materialize(confusion_counts(df, label, predicted))
    classes = distinct_levels(counts, explode(array(*_CONFUSION_KEYS)), _MAX_CLASSES)
    cells = [
        {"actual": actual, "predicted": prediction}
        for actual in classes
        for prediction in classes
    ]
    all_pairs = create_small_dataframe(
        df.sparkSession, cells, counts.select(*_CONFUSION_KEYS).schema.toDDL()
    )
    return all_pairs.join(counts, _CONFUSION_KEYS, "left").fillna({"n": 0})


def class_metrics(counts: DataFrame) -> DataFrame:
    """Compute ``n_actual``, ``n_predicted``, ``n_right`` and derived metrics per ``label`` from ``confusion_counts``.

    ``precision`` is null for a class that is never predicted and ``recall`` for one that never occurs; ``f1`` is 0
    in both cases. ``mistaken_for`` is the class's most frequent incorrect prediction (the smallest on ties), or
    null if the class is never misclassified.
    """
    class_label = explode(array_distinct(array(*_CONFUSION_KEYS))).alias("label")
    is_actual, is_predicted = (F.col(key) == F.col("label") for key in _CONFUSION_KEYS)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, F.col("n")).otherwise(0))

    error_sort_key = struct((-F.col("n")).alias("rarity"), "predicted")
    agg_exprs = {
        "n_actual": count_where(is_actual),
        "n_predicted": count_where(is_predicted),
        "n_right": count_where(is_actual & is_predicted),
        "mistaken_for": F.min(when(is_actual & ~is_predicted, error_sort_key))[
            "predicted"
        ],
    }
    rates = {
        "precision": safe_divide("n_right", "n_predicted"),
        "recall": safe_divide("n_right", "n_actual"),
        "f1": safe_divide(
            2 * F.col("n_right"), F.col("n_actual") + F.col("n_predicted")
        ),
    }
    return aggregate(counts.select("*", class_label), ["label"], agg_exprs).withColumns(
        rates
    )


def class_averages() -> dict[str, Column]:
    """Return aggregates over ``class_metrics`` for accuracy, macro F1 and support-weighted F1."""
    return {
        "accuracy": safe_divide(F.sum("n_right"), F.sum("n_actual")),
        "macro_f1": avg("f1"),
        "weighted_f1": safe_divide(
            F.sum(F.col("f1") * F.col("n_actual")), F.sum("n_actual")
        ),
    }


def _counts_per_score(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str]
) -> DataFrame:
    valid_rows = df.where(all_not_null([binary_label(label), finite(score)]))
    counts = {
        "_positives": count_if(col(label) == 1),
        "_negatives": count_if(col(label) == 0),
    }
    return materialize(
        aggregate(valid_rows, [*by, col(score).alias("threshold")], counts)
    )


def roc_curve(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute true and false positive counts and rates per group, using each score as an inclusive threshold."""
    counts = _counts_per_score(df, label, score, by)
    class_totals = {
        "_all_positives": F.sum("_positives"),
        "_all_negatives": F.sum("_negatives"),
    }
    running_sums = {"_positives_above": "_positives", "_negatives_above": "_negatives"}
    points = (
        OrderedRows.of(counts, [-F.col("threshold")], by).sum_before(running_sums).rows
    )
    true_positives, false_positives = (
        F.col(preceding) + F.col(current) for preceding, current in running_sums.items()
    )
    curve = {
        "true_positives": true_positives,
        "false_positives": false_positives,
        "tpr": safe_divide(true_positives, "_all_positives"),
        "fpr": safe_divide(false_positives, "_all_negatives"),
    }
    points = enrich(points, group_lookup(counts, by, class_totals, null_safe=True))
    return points.select(*cols(by), "threshold", *alias_columns(curve))


def roc_auc(
    df: DataFrame, label: ColumnLike, score: ColumnLike, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``positives`` and the exact ``auc`` per group.

    Tied pairs count as 0.5. The AUC is null for a group with only one class.
    """
    counts = _counts_per_score(df, label, score, by)
    points = (
        OrderedRows.of(counts, [-F.col("threshold")], by)
        .sum_before({"_above": "_positives"})
        .rows
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    mann_whitney_u = F.sum(
        F.col("_negatives") * (F.col("_above") + F.col("_positives") / 2)
    )
    auc = safe_divide(mann_whitney_u, positives.cast("double") * negatives)
    return aggregate(
        points, by, {"n": positives + negatives, "positives": positives, "auc": auc}
    )


def fold_summary(
    df: DataFrame,
    metric_fn: Callable[..., DataFrame],
    metric: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a metric per group and ``fold``, plus its mean, population stddev and pooled value across folds.

    ``metric_fn(df, by=...)`` must return one row per group with the column ``metric``. Rows with a null fold
    are excluded.
    """
    fold = F.col("fold")
    with_pooled_rows = df.where(fold.isNotNull()).withColumn(
        "fold", explode(array(fold, lit(None)))
    )
    results = materialize(metric_fn(with_pooled_rows, by=[*by, "fold"]))
    fold_metric = when(fold.isNotNull(), col(metric))
    summary = {
        f"mean_{metric}": avg(fold_metric),
        f"std_{metric}": stddev_pop(fold_metric),
        f"pooled_{metric}": F.max(when(fold.isNull(), col(metric))),
    }
    return enrich(
        results.where(fold.isNotNull()),
        group_lookup(results, by, summary, null_safe=True),
    )
