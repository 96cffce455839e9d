"""Frequency-based recommendations: each user's top items, backfilled with globally popular items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, array_union, coalesce

from featureworks.functions.columns import col
from featureworks.operators.aggregates import (
    aggregate,
    global_aggregate,
    ranked_list,
    top_values,
    value_counts,
)
from featureworks.operators.ordering import top_k_per_group


def recommend(
    users: DataFrame,
    history: DataFrame,
    recent: DataFrame,
    user_col: str,
    item_col: str,
    k: int,
    backfill: int,
) -> DataFrame:
    """Recommend up to ``k`` ``items`` per distinct non-null user, ``own_count`` of them from the user's history.

    Each list starts with the user's most frequent items in ``history``. Remaining slots are filled from the
    ``backfill`` most frequent items in ``recent``, skipping duplicates. Ties are broken by ascending item.
    """
    has_user = col(user_col).isNotNull()
    counts = value_counts(history.where(has_user), item_col, by=[user_col])
    top_items = top_k_per_group(counts, [user_col], [-F.col("n"), item_col], k)
    items_by_user = aggregate(
        top_items, [user_col], {"_own": ranked_list(item_col, ["place"])}
    )
    popular_items = global_aggregate(
        top_values(recent, item_col, backfill), ranked_list(item_col, ["place"])
    )
    user_items = coalesce("_own", array())
    target_users = users.where(has_user).select(col(user_col)).distinct()
    return target_users.join(items_by_user, user_col, "left").select(
        col(user_col),
        F.slice(array_union(user_items, popular_items), 1, k).alias("items"),
        array_size(user_items).alias("own_count"),
    )
