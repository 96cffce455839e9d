"""Build the denormalised sales table from line items and their dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from featureworks.functions.columns import finite, alias_columns
from featureworks.functions.dates import to_period
from featureworks.operators.aggregates import aggregate, group_lookup, global_aggregate
from featureworks.operators.joins import Lookup, enrich, union_splits
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize, repartition_if_small

# Dimension table -> (primary key, foreign key in the referencing table, attribute columns).
_DIMENSIONS = {
    "part": ("p_partkey", "sku", ["p_brand", "p_size"]),
    "supplier": ("s_suppkey", "agency", ["s_nationkey"]),
    "orders": ("o_orderkey", "l_orderkey", ["o_orderpriority", "o_custkey"]),
    "customer": ("c_custkey", "o_custkey", ["c_mktsegment"]),
}


def _read_line_items(spark: SparkSession, input_dir: str) -> DataFrame:
    fact_cols = {
        "agency": "l_suppkey",
        "sku": "l_partkey",
        "year_month": to_period("l_shipdate"),
        "volume": finite("l_quantity"),
    }
    return read_table(spark, input_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *alias_columns(fact_cols)
    )


def _read_dimensions(spark: SparkSession, input_dir: str) -> dict[str, Lookup]:
    return {
        name: Lookup(
            read_table(spark, input_dir, name).select(
                col(primary_key).alias(foreign_key), *attributes
            ),
            [foreign_key],
        )
        for name, (primary_key, foreign_key, attributes) in _DIMENSIONS.items()
    }


def dimension_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null foreign keys, unmatched foreign keys and duplicate primary keys for each sales dimension."""
    line_items = _read_line_items(spark, input_dir)
    dimensions = _read_dimensions(spark, input_dir)

    def audit_dimension(name: str, dimension: Lookup) -> DataFrame:
        (join_key,) = dimension.keys
        key_counts = aggregate(
            dimensions["orders"].table if name == "customer" else line_items,
            [join_key],
            {"n": count("*")},
        )
        dimension_keys = dimension.table.select(
            join_key, lit(True).alias("known")
        ).distinct()
        conditions = {
            "n_rows": lit(True),
            "null_keys": col(join_key).isNull(),
            "unknown_keys": col(join_key).isNotNull() & col("known").isNull(),
        }
        aggs = {
            metric: coalesce(F.sum(when(condition, col("n"))), lit(0))
            for metric, condition in conditions.items()
        }
        duplicate_count = global_aggregate(dimension.repeated_keys(), count("*"))
        return aggregate(
            key_counts.join(dimension_keys, join_key, "left"), [], aggs
        ).withColumn("repeated_keys", duplicate_count)

    audit_df = union_splits(
        {
            name: audit_dimension(name, dimension)
            for name, dimension in dimensions.items()
        },
        tag="dimension",
    )
    return audit_df.select(
        "dimension", "n_rows", "null_keys", "unknown_keys", "repeated_keys"
    )


def star_join_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export line items enriched with part, supplier, order and customer attributes and monthly volume totals."""
    out = JobOutput(spark, output_dir)
    line_items = _read_line_items(spark, input_dir)
    dimensions = _read_dimensions(spark, input_dir)
    orders = enrich(dimensions["orders"].table, dimensions["customer"]).drop(
        "o_custkey"
    )
    agency_totals = materialize(
        aggregate(
            line_items, ["agency", "year_month"], {"agency_volume": F.sum("volume")}
        )
    )
    sales = enrich(
        repartition_if_small(line_items),
        dimensions["part"],
        dimensions["supplier"],
        Lookup(orders, dimensions["orders"].keys),
        group_lookup(
            agency_totals, ["year_month"], {"industry_volume": F.sum("agency_volume")}
        ),
        Lookup(agency_totals, ["agency", "year_month"]),
    )
    sales = out.table("sales", sales)
    out.csv("export", sales)
    return sales


JOBS = [dimension_key_audit, star_join_export]
