"""Imputation, encoding and scaling of loan features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from featureworks.functions.columns import alias_columns, total
from featureworks.functions.numbers import flag
from featureworks.models import linear
from featureworks.operators.encoders import count_encoding, key_counts
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.missing import (
    fill_constants,
    fit_fill_values,
    impute_by_regression,
    nullify,
    replace_with_median,
)
from featureworks.operators.ordering import forward_fill
from featureworks.operators.sampling import repeated_splits
from featureworks.operators.scaling import fit_scales, quantile_bins
from featureworks.parallel import parallel_map
from featureworks.plans.loans.inputs import IDS, LABEL, applicant_age, read_loans

_INCOME_LIMIT = 250_000
_AMOUNTS = [
    "disbursed_amount",
    "asset_cost",
    "ltv",
    "bureau_score",
    "accounts",
    "current_balance",
    "sanctioned_amount",
    "drawn_amount",
]


def loan_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values with a per-column strategy and replace income outliers with the median."""
    loans = nullify(read_loans(spark, input_dir), sentinels={"bureau_score": -1})
    strategies = {"ltv": "median", "bureau_score": "mean", "employment_type": "mode"}
    fill_values = parallel_map(
        lambda name: fit_fill_values(loans, [name], strategies[name])[name], strategies
    )
    loans = loans.withColumn("bureau_score", col("bureau_score").cast("double"))
    loans = fill_constants(
        loans,
        dict(zip(strategies, fill_values)) | {"existing_emi": 0.0},
        indicate=["existing_emi"],
    )
    loans = impute_by_regression(loans, "emi", "disbursed_amount")
    loans = replace_with_median(
        loans,
        ["monthly_income"],
        replaced=lambda income: income > _INCOME_LIMIT,
        counted=lambda income: income < _INCOME_LIMIT,
    )
    return loans.select(
        *IDS,
        *strategies,
        "existing_emi",
        "existing_emi_missing",
        "emi",
        "monthly_income",
    )


def applicant_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill applicant age, income, instalment and employment type in loan ID order.

    ``carried`` is the number of values filled in each row. Rows before a column's first non-null value are dropped.
    """
    columns = ["age", "monthly_income", "emi", "employment_type"]
    null_count = total(flag(col(name).isNull()) for name in columns)
    loans = read_loans(spark, input_dir).withColumn("age", applicant_age())
    return forward_fill(
        loans.select(*IDS, *columns, null_count.alias("carried")), columns, IDS
    ).dropna()


def id_count_encodings(loans: DataFrame) -> list[Lookup]:
    """Build count-encoding lookups for the ID columns.

    Pincode and employee are encoded by frequency, relative count and rank. The (branch, employee) and
    (supplier, employee) pairs are encoded by frequency only.
    """
    keys = {name: [f"{name}_id"] for name in ["pincode", "employee"]}
    keys |= {name: [f"{name}_id", "employee_id"] for name in ["branch", "supplier"]}
    counts = dict(zip(keys, key_counts(loans, list(keys.values()))))

    def encode_single_key(name: str) -> Lookup:
        output_cols = {
            "frequency": f"{name}_frequency",
            "relative": f"{name}_count",
            "rank": f"{name}_rank",
        }
        return count_encoding(loans, keys[name], **output_cols, counted=counts[name])

    def encode_employee_pair(name: str) -> Lookup:
        frequency_col = f"{name}_employee_frequency"
        return count_encoding(
            loans,
            keys[name],
            frequency=frequency_col,
            null_safe=True,
            counted=counts[name],
        )

    return parallel_map(encode_single_key, ["pincode", "employee"]) + parallel_map(
        encode_employee_pair, ["branch", "supplier"]
    )


def loan_count_encodings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count-encode high-cardinality IDs and ID pairs."""
    loans = read_loans(spark, input_dir)
    encodings = id_count_encodings(loans)
    return enrich(loans, *encodings).select(
        *IDS, *[name for lookup in encodings for name in lookup.values]
    )


def loan_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign equal-width bins for amount and bureau score, and quartiles for income and balance."""
    loans = read_loans(spark, input_dir)
    scales = fit_scales(loans, ["disbursed_amount", "bureau_score"])
    quartiles = quantile_bins(loans, ["monthly_income", "current_balance"], 4)
    amount_bins = scales["disbursed_amount"].equal_width_bins(4)
    bin_cols = {
        "amount_bin": amount_bins.index,
        "amount_lo": amount_bins.lower_edge,
        "amount_hi": amount_bins.upper_edge,
        "score_bin": scales["bureau_score"].equal_width_bins(7).index,
        "income_quartile": quartiles["monthly_income"].index,
        "balance_quartile": quartiles["current_balance"].index,
    }
    return loans.select(*IDS, *alias_columns(bin_cols))


def scaled_feature_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build standardised and min-max scaled feature vectors, with scaling fitted on labelled loans."""
    loans = read_loans(spark, input_dir)
    columns = [
        "disbursed_amount",
        "asset_cost",
        "ltv",
        "bureau_score",
        "current_balance",
        "monthly_income",
    ]
    scales = fit_scales(loans.dropna(subset=LABEL), columns).values()
    output_cols = {
        "target": LABEL,
        "standard_scaled": array(*[scale.standard for scale in scales]),
        "min_max_scaled": array(*[scale.min_max for scale in scales]),
    }
    return loans.select(*IDS, *alias_columns(output_cols))


def amount_components(loans: DataFrame) -> list[linear.Component]:
    return linear.principal_components(
        linear.moments(loans.dropna(subset=LABEL), _AMOUNTS), 2
    )


def principal_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each loan's amounts onto the first two principal components, fitted on labelled loans."""
    loans = read_loans(spark, input_dir)
    components = list(enumerate(amount_components(loans), start=1))
    return loans.select(
        *IDS,
        *[component.projection.alias(f"pc{n}") for n, component in components],
        *[
            lit(component.variance_share).cast("double").alias(f"share{n}")
            for n, component in components
        ],
    )


def repeated_holdouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate five independent 60/20/20 splits whose assignments stay stable as the table grows."""
    split_fractions = {"train": 0.6, "valid": 0.2, "test": 0.2}
    return repeated_splits(
        read_loans(spark, input_dir).select(*IDS), IDS, 5, split_fractions
    )


JOBS = [
    loan_imputation,
    applicant_forward_fill,
    loan_count_encodings,
    loan_bins,
    scaled_feature_vectors,
    principal_components,
    repeated_holdouts,
]
