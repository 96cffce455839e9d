"""Readers and column definitions shared by the loan jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from featureworks.functions.columns import binary_label
from featureworks.functions.dates import age_years, parse_date
from featureworks.operators.missing import nullify
from featureworks.sources.tables import read_table

IDS = ["loan_id"]
LABEL = "loan_default"
MEASURES = [
    "disbursed_amount",
    "asset_cost",
    "ltv",
    "bureau_score",
    "accounts",
    "active_accounts",
    "overdue_accounts",
    "current_balance",
    "sanctioned_amount",
    "drawn_amount",
    "inquiries",
    "monthly_income",
    "emi",
    "existing_emi",
]
FLAGS = ["tax_id_flag", "voter_id_flag"]
NUMERIC = MEASURES + FLAGS
ENTITY_IDS = [
    "branch_id",
    "supplier_id",
    "manufacturer_id",
    "state_id",
    "pincode_id",
    "employee_id",
]
CATEGORIES = ["employment_type", "bureau_grade"]

_DATE_PATTERN = "dd-MM-yy"
_LATEST_BIRTH_YEAR = 2000


def read_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read loans, replacing non-finite numbers with null and normalising the label to 0, 1 or null."""
    return nullify(read_table(spark, input_dir, "loans")).withColumn(
        LABEL, binary_label(LABEL)
    )


def read_labelled_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_loans(spark, input_dir).dropna(subset=LABEL)


def disbursal_day() -> Column:
    return parse_date("disbursal_date", _DATE_PATTERN)


def applicant_age() -> Column:
    return age_years(
        parse_date("date_of_birth", _DATE_PATTERN, latest_year=_LATEST_BIRTH_YEAR),
        disbursal_day(),
    )
