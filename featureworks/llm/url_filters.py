"""Block pages and their URL aliases using host and path rules.

Redirects and canonical links define edges between equivalent URLs. A block propagates to every alias in the same
connected component, unless one of them is explicitly allowed. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    least,
    left,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from featureworks.functions.columns import alias_columns
from featureworks.llm.components import connected_components, with_component
from featureworks.llm.urls import (
    normalise_url,
    extract_declared_targets,
    extract_host,
    extract_path,
    canonicalise_url,
)
from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch, stored

_URL_KEYS = ["host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``filter_urls`` from a small list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_through`` per page.

    A rule has a ``verdict`` of allow or block, and matches its ``host`` and all subdomains when its ``path`` is a
    prefix of the page's path. The longest match wins; ties prefer allow, then the first rule alphabetically. Rules with
    a null field or an unknown verdict are ignored.

    A page with no matching rule is allowed, unless a rule blocks one of its aliases and no rule allows any;
    ``blocked_through`` then holds the first blocked alias. Aliases come from canonical links and refresh tags in
    ``html``, the ``redirects`` table of ``source`` and ``target`` URLs, and ``canonicalise_url`` if ``infer_redirects``
    is set. They need not appear in ``pages``. ``alias_group`` is the smallest normalised URL among a page's aliases.

    A ``url`` that is null or lacks ``://`` has an empty host and path and no aliases. A null ``html`` yields no links.
    Rows with null or duplicate ids each get a verdict, other columns are ignored, and empty input gives empty output.
    """
    url = col("url")
    targets = extract_declared_targets(col("html"), url)
    if infer_redirects:
        targets = array_append(targets, canonicalise_url(url))
    with Scratch(pages.sparkSession, release_shuffles=True) as scratch:
        parsed_df = scratch.table(
            pages.select("page_id", url, *_location(url), targets.alias("targets"))
        )
        links_df = parsed_df.select(
            url.alias("source"), explode("targets").alias("target")
        )
        if redirects is not None:
            links_df = links_df.union(redirects.select("source", "target"))
        endpoints = [normalise_url(col(name)) for name in links_df.columns]
        links_df = scratch.table(links_df.where(endpoints[0] != endpoints[1]))
        components = connected_components(links_df.select(*endpoints))

        endpoint_dfs = [
            links_df.select(*_location(col(name))) for name in links_df.columns
        ]
        urls_df = scratch.table(
            reduce(
                DataFrame.union, endpoint_dfs, parsed_df.select(*_URL_KEYS, "address")
            ).distinct()
        )
        matched_df = scratch.table(
            with_component(
                _match_rules(urls_df, rules), "address", components, "alias_group"
            )
        )
        rule_lookup = Lookup(
            matched_df.select(*_URL_KEYS, "rule", "verdict").distinct(), _URL_KEYS
        )
        page_groups_df = with_component(
            parsed_df.drop("url", "targets"), "address", components, "alias_group"
        )
        enriched_df = enrich(
            scratch.table(page_groups_df),
            rule_lookup,
            Lookup(_find_blocked_groups(matched_df), ["alias_group"]),
        )
        blocked_through = when(col("rule").isNull(), col("blocked_alias"))
        verdict = coalesce(
            "verdict", when(blocked_through.isNull(), "allow").otherwise("block")
        )
        output_cols = {
            "verdict": verdict,
            "alias_group": "alias_group",
            "blocked_through": blocked_through,
        }
        return stored(
            enriched_df.select(
                "page_id", *_URL_KEYS, "rule", *alias_columns(output_cols)
            )
        )


def _location(url: Column) -> list[Column]:
    return alias_columns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "address": normalise_url(url),
        }
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the URLs that match a rule, each with its highest-priority ``rule`` and ``verdict``.

    Hosts are joined to rules on each domain suffix, so the cost per page does not grow with the size of the blocklist.
    """
    valid_rules_df = rules.where(col("verdict").isin("allow", "block")).dropna(
        subset=_URL_KEYS
    )
    valid_rules_df = valid_rules_df.select(
        lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    max_labels = valid_rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefix_lengths_df = valid_rules_df.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("prefix_lengths")
    )
    # The second join uses only path prefixes of these lengths, so it scales to any number of rules per domain.
    probes_df = enrich(
        urls.withColumn("domain", explode(domains)),
        Lookup(prefix_lengths_df, ["domain"]),
        how="inner",
    )
    prefixes = transform("prefix_lengths", lambda length: left(col("path"), length))
    probes_df = probes_df.select(
        *urls.columns, "domain", explode(prefixes).alias("prefix")
    )
    verdicts_df = valid_rules_df.groupBy("domain", "prefix").agg(
        F.min("verdict").alias("verdict")
    )
    matched_df = enrich(
        probes_df, Lookup(verdicts_df, ["domain", "prefix"]), how="inner"
    )
    rule = concat("domain", "prefix")
    best_match = F.min(struct(-F.length(rule), "verdict", rule.alias("rule"))).alias(
        "deciding"
    )
    return (
        matched_df.groupBy(*urls.columns)
        .agg(best_match)
        .select(*urls.columns, "deciding.rule", "deciding.verdict")
    )


def _find_blocked_groups(rule_matches: DataFrame) -> DataFrame:
    groups_df = rule_matches.groupBy("alias_group").agg(
        bool_and(col("verdict") == "block").alias("blocked"),
        F.min("address").alias("blocked_alias"),
    )
    return groups_df.where("blocked").drop("blocked")
