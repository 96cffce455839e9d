"""Customer purchase profiles as sparse features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove

from featureworks.functions.categories import tags
from featureworks.functions.columns import alias_columns
from featureworks.operators.aggregates import value_counts
from featureworks.operators.encoders import label_encoding
from featureworks.operators.joins import Lookup, enrich
from featureworks.operators.sparse import (
    sparse_multi_hot,
    sparse_rows,
    tag_encoding,
    united_codes,
)
from featureworks.sources.outputs import JobOutput
from featureworks.sources.tables import read_table
from featureworks.sources.workspace import materialize, measured

_CUSTOMER_KEYS = ["o_custkey"]


def sparse_purchase_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a sparse profile per customer with each part's share of their purchases and the tags of those parts.

    A part's tags are the words in its name. Purchased parts and all tags are label-encoded from 0 in ascending order,
    and the two encodings are saved as ``part_codes`` and ``tag_codes``.
    """
    out = JobOutput(spark, output_dir)
    line_items = read_table(spark, input_dir, "lineitem").select(
        *alias_columns({"o_orderkey": "l_orderkey", "part": "l_partkey"})
    )
    orders = (
        read_table(spark, input_dir, "orders")
        .select("o_orderkey", *_CUSTOMER_KEYS)
        .dropna()
    )
    purchases = enrich(line_items.dropna(), Lookup(orders, ["o_orderkey"]), how="inner")
    purchase_counts = materialize(value_counts(purchases, "part", by=_CUSTOMER_KEYS))
    name_tokens = array_remove(tags("p_name", " "), "")
    parts = read_table(spark, input_dir, "part").select(
        *alias_columns({"part": "p_partkey", "tags": name_tokens})
    )

    part_codes = label_encoding(purchase_counts, "part", "code")
    tag_codes = tag_encoding(parts, "tags")
    part_codes.save(out.path("part_codes"))
    tag_codes.save(out.path("tag_codes"))
    tag_lookup = Lookup(
        measured(sparse_multi_hot(parts, ["part"], "tags", tag_codes)), ["part"]
    )
    customer_tags = united_codes(
        enrich(purchase_counts, tag_lookup), _CUSTOMER_KEYS, "codes"
    ).withColumnRenamed("codes", "tag_codes")
    part_shares = sparse_rows(purchase_counts, _CUSTOMER_KEYS, part_codes, count="n")
    output_cols = {"purchases": "total", "part_codes": "codes", "part_shares": "shares"}
    return out.table(
        "profiles",
        part_shares.select(*_CUSTOMER_KEYS, *alias_columns(output_cols)).join(
            customer_tags, _CUSTOMER_KEYS
        ),
    )


JOBS = [sparse_purchase_profiles]
