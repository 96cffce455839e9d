"""Repair the structure of arbitrarily long conversations with minimum-cost edits.

Conversations are split into chunks that run the Viterbi backward pass in parallel, each from a speculative cost vector.
Fix-up passes then rerun each chunk from its successor's result, stopping once the new vectors differ from the old by a
constant, which almost always takes only a few rows (Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming
Through Rank Convergence", 2014). Each chunk uses the converged vectors to trace its part of the optimal edit sequence.
These passes do not carry the text: rows are identified by a digest until the repaired turns are assembled.
"""

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    create_map,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from featureworks.functions.columns import ColumnLike, alias_columns, comparison_key
from featureworks.llm.expressions import WORD_PATTERN, let
from featureworks.llm.turn_lattice import (
    MUST_DELETE,
    EDIT_COSTS,
    FINAL_COSTS,
    START,
    STATES,
    TRUNCATION_COST,
    TurnLattice,
)
from featureworks.operators.aggregates import aggregate
from featureworks.operators.joins import Lookup, enrich, semi_join
from featureworks.operators.ordering import with_rank
from featureworks.sources.workspace import Scratch, stored

_TURN_KEY = ["conv_id", "turn", "role", "digest"]
_CHUNK_KEY = ["conversation", "chunk"]
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_FAULTS = ["blank", "duplicate", "truncated"]
_COMPLETE_ENDING_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
# Rows with the same turn and role are sorted by a text prefix of this length, then by digest.
_SORT_PREFIX_CHARS = 24
# Chunks still changing after this many fix-up passes are not expected to converge without better initial costs.
_PLAIN_PASSES = 3
_DIGESTS_PER_BATCH = 1000


@dataclass(frozen=True)
class RepairResult:
    """Repair output. ``edits`` has one row per edit; within a ``conv_id``, ``step`` increases but may have gaps.

    ``edit`` is K (keep), R (reassign role), D (delete) or I (insert), with its ``cost`` and the resulting ``role``.
    Each edit applies to ``n_rows`` identical input rows, described by ``turn``, ``old_role`` and ``fault``.
    ``illegal`` counts those rows that have an invalid role transition.
    """

    edits: DataFrame
    _steps: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations: ``conv_id``, ``step``, ``role`` and ``text`` (empty for inserted turns)."""
        return self._steps.where(col("edit") != "D").drop("edit", "n_rows")

    def report(self, conversations: DataFrame) -> DataFrame:
        """Summarise missing turn numbers (``gaps``), faults and repairs for each ``conv_id`` in ``conversations``.

        ``audit`` lists the edit codes in order, and ``repaired_sha256`` hashes the repaired turns as ``role:text``
        lines. A conversation with no input rows gets zeros, an empty audit and the hash of the empty string.
        """
        turn = col("turn").cast("decimal(20)")
        metrics = {
            "gaps": (F.max(turn) - F.min(turn) + 1 - count_distinct("turn")).try_cast(
                "bigint"
            ),
            **{
                fault: F.sum(when(col("fault") == fault, col("n_rows")))
                for fault in _FAULTS
            },
            "illegal": F.sum("illegal"),
            "cost": F.sum("cost"),
        }
        tables = [
            conversations.select("conv_id").distinct(),
            aggregate(self.edits, ["conv_id"], metrics),
        ]
        report_df, *results = (
            df.withColumn("key", struct("conv_id"))
            for df in [*tables, _hash_conversations(self._steps)]
        )
        for result in results:
            report_df = report_df.join(result.drop("conv_id"), "key", "left")
        defaults = dict.fromkeys(metrics, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return report_df.drop("key").fillna(defaults)


def repair_conversations(turns: DataFrame, chunk_rows: int = 256) -> RepairResult:
    """Find the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty, or an optional system turn followed by alternating user and assistant turns.

    ``turns`` must have a ``conv_id``, a ``turn`` number, a ``role`` (identified by its first letter) and a ``text``. A
    row's fault is the first that applies of ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier row) and ``truncated`` (does not end in a period, exclamation mark or question mark). Keeping a row costs 0,
    reassigning its role costs 1 and deleting it costs 2. Blank and duplicate rows must be deleted. Inserting an empty
    turn costs 5, as does retaining a truncated row. Ties go to the lexicographically smallest sequence of edit codes.

    A null role or text is treated as a single space, null turns sort first, and null ids form one conversation. Rows
    with the same turn are sorted by role and text, so repeated rows are adjacent and flagged as duplicates. Texts may
    be any length, other columns are ignored, and empty input gives no edits. ``chunk_rows`` does not affect the result.
    """
    filled_cols = {name: coalesce(name, lit(" ")) for name in ("role", "text")}
    rows = turns.select("conv_id", "turn", *alias_columns(filled_cols)).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    with Scratch(turns.sparkSession, release_shuffles=True) as scratch:
        chunks = scratch.table(
            _build_chunks(_flag_faulty_turns(rows, scratch), chunk_rows)
        )
        long_conv_chunks = chunks.where((col("chunk") > 0) | col("is_full")).select(
            *_CHUNK_KEY, "symbols", "last_role"
        )
        boundaries = _with_entry_states(
            _propagate_chunk_costs(long_conv_chunks, scratch), scratch
        )
        edits = stored(
            _trace_edits(chunks.join(boundaries, _CHUNK_KEY, "left"), chunk_rows)
        )

    is_kept = col("edit").isin("K", "R")
    output_cols = ["conv_id", "step", "edit", "n_rows", "role", "text"]
    texts = rows.select(comparison_key(_TURN_KEY).alias("row"), "text").dropDuplicates(
        ["row"]
    )
    kept = edits.where(is_kept).join(
        texts, comparison_key(["conv_id", "turn", "old_role", "digest"]) == col("row")
    )
    inserts_and_deletes = edits.where(~is_kept).withColumn(
        "text", when(col("edit") == "I", "")
    )
    return RepairResult(
        edits.drop("digest"),
        kept.select(*output_cols).union(inserts_and_deletes.select(*output_cols)),
    )


def _flag_faulty_turns(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Deduplicate rows, adding the count (``copies``), position (``place``) and first occurrence's ``fault``."""
    text, fault = col("text"), col("fault")
    text_cols = {
        "opening": F.left(text, lit(_SORT_PREFIX_CHARS)),
        "fault": when(~text.rlike(WORD_PATTERN), "blank").when(
            ~text.rlike(_COMPLETE_ENDING_PATTERN), "truncated"
        ),
    }
    deduped = scratch.table(
        aggregate(
            rows, [*_TURN_KEY, *alias_columns(text_cols)], {"copies": F.count("*")}
        )
    )
    content_key = ["conv_id", "role", "digest"]
    first_turns = aggregate(
        deduped,
        content_key,
        {"first_turn": F.min(comparison_key(["turn"])), "turns": F.count("*")},
    )
    duplicates = Lookup(
        scratch.table(first_turns.where("turns > 1").drop("turns")),
        content_key,
        null_safe=True,
    )
    ranked = scratch.table(
        with_rank(
            deduped, "place", ["turn", "role", "opening", "digest"], by=["conv_id"]
        )
    )
    is_duplicate = (col("first_turn") < comparison_key(["turn"])) & ~fault.eqNullSafe(
        "blank"
    )
    return enrich(ranked, duplicates).withColumn(
        "fault", when(is_duplicate, "duplicate").otherwise(fault)
    )


def _build_chunks(flagged_turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Group turns into chunks of ``rows`` and lattice ``symbols``. All extra copies of a row share one entry."""

    def build_entry(is_copy: bool, fault: Column, n_rows: Column) -> Column:
        fields = {
            "is_copy": lit(is_copy),
            "fault": fault,
            "n_rows": n_rows.cast("bigint"),
        }
        return when(
            n_rows > 0,
            struct("place", *alias_columns(fields), "turn", "role", "digest"),
        )

    def to_symbol(row: Column) -> Column:
        initial = when(
            _role_initial(row["role"]).isin("s", "u", "a"), _role_initial(row["role"])
        ).otherwise("o")
        fault_symbol = when(row["fault"] == "truncated", upper(initial)).otherwise(
            MUST_DELETE
        )
        return when(row["fault"].isNull(), initial).otherwise(fault_symbol)

    fault = col("fault")
    copies_entry = build_entry(
        True, when(fault == "blank", fault).otherwise("duplicate"), col("copies") - 1
    )
    entries = flagged_turns.withColumn(
        "entry", explode(array(build_entry(False, fault, lit(1)), copies_entry))
    )
    keys = alias_columns(
        {"conversation": struct("conv_id"), "chunk": expr(f"place div {chunk_rows}")}
    )
    aggs = {
        "rows": sort_array(collect_list("entry")),
        "is_full": (F.max("place") + 1) % chunk_rows == 0,
    }
    derived = {
        "symbols": array_join(transform("rows", to_symbol), ""),
        "last_role": element_at("rows", -1)["role"],
    }
    return aggregate(entries, keys, aggs).withColumns(derived)


def _propagate_chunk_costs(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the exact costs ``after`` each chunk, up to an additive constant, and its ``is_last`` flag."""
    final_costs = lit(list(FINAL_COSTS))
    speculative_costs = _apply_lattice_method(
        TurnLattice.costs_before, "array<int>", "symbols", final_costs
    )
    df = scratch.table(
        chunks.withColumns({"after": final_costs, "before": speculative_costs})
    )
    next_costs = coalesce("neighbour", final_costs)
    fixed_up = _apply_lattice_method(
        TurnLattice.fixed_up, "array<int>", "symbols", next_costs, "after", "before"
    )
    updates = {
        "after": next_costs,
        "before": fixed_up,
        "earlier": col("before"),
        "is_last": col("neighbour").isNull(),
    }
    for pass_number in count(1):
        df = scratch.table(
            _with_neighbour(df, "before", 1).withColumns(updates).drop("neighbour"),
            replacing=df,
        )
        changed = df.where((col("before") != col("earlier")) & (col("chunk") > 0))
        if changed.isEmpty():
            return df
        if pass_number == _PLAIN_PASSES:
            unconverged = semi_join(df, changed, ["conversation"])
            refined = df.join(
                _refine_speculative_costs(unconverged, scratch), _CHUNK_KEY, "left"
            )
            refined = refined.withColumn("before", coalesce("guess", "before")).drop(
                "guess"
            )
            df = scratch.table(refined, replacing=df)


def _refine_speculative_costs(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute a better speculative cost vector (``guess``) for the start of each chunk, given whole conversations.

    The vectors never converge in a long run of rows that share a role or are all deleted, so a correction would
    propagate by only one chunk per pass. Running each chunk from four basis vectors gives its min-plus cost matrix,
    which determines its output for any input. Composing the matrices gives vectors that the next fix-up pass verifies.
    """

    def min_plus_dot(left: Column, right: Column) -> Column:
        return array_min(zip_with(left, right, lambda x, y: x + y))

    def min_plus_matmul(left: Column, right: Column) -> Column:
        right_columns = [
            array(*[right[state][end] for state in STATES]) for end in STATES
        ]
        return transform(
            left,
            lambda row: array(*[min_plus_dot(row, column) for column in right_columns]),
        )

    matrix = _apply_lattice_method(
        TurnLattice.costs_between, "array<array<bigint>>", "symbols"
    )
    scanned = _parallel_prefix_scan(
        chunks.select(*_CHUNK_KEY, matrix.alias("value")),
        1,
        min_plus_matmul,
        lit(False),
        scratch,
    )
    totals = transform(
        "value", lambda costs: min_plus_dot(costs, lit(list(FINAL_COSTS)))
    )
    normalised = let(
        totals,
        lambda costs: transform(
            costs, lambda cost: (cost - array_min(costs)).cast("int")
        ),
    )
    return scanned.select(*_CHUNK_KEY, normalised.alias("guess"))


def _with_entry_states(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``after``, ``is_last``, the trace's ``entry`` state and ``previous_role`` for each converged chunk."""
    exit_states = _apply_lattice_method(
        TurnLattice.exits, "array<int>", "symbols", "after"
    )
    value = col("value")
    seeded_value = when(
        col("chunk") == 0, array_repeat(value[START], len(STATES))
    ).otherwise(value)
    transitions = chunks.select(
        *_CHUNK_KEY, "after", "is_last", "last_role", exit_states.alias("value")
    )

    def compose(current: Column, previous: Column) -> Column:
        return transform(previous, lambda state: current[state])

    is_resolved = size(array_distinct(value)) == 1
    resolved = _parallel_prefix_scan(
        transitions.withColumn("value", seeded_value), -1, compose, is_resolved, scratch
    )
    boundary = struct(
        value[START].alias("entry"), col("last_role").alias("previous_role")
    )
    return _with_neighbour(resolved, boundary, -1).select(
        *_CHUNK_KEY, "after", "is_last", "neighbour.*"
    )


def _parallel_prefix_scan(
    chunks: DataFrame,
    direction: int,
    chained: Callable[[Column, Column], Column],
    is_final: Column,
    scratch: Scratch,
) -> DataFrame:
    """Combine each chunk's ``value`` with those of all chunks in ``direction``, doubling the stride each round."""
    df, stride = scratch.table(chunks), 1
    value = col("value")
    neighbour = col("neighbour")
    while df.agg(bool_or(~is_final) & (F.max("chunk") >= stride)).first()[0]:
        combined = when(neighbour.isNull(), value).otherwise(chained(value, neighbour))
        joined = _with_neighbour(df, value, direction * stride).withColumn(
            "value", combined
        )
        df = scratch.table(joined.drop("neighbour"), replacing=df)
        stride = 2 * stride
    return df


def _with_neighbour(chunks: DataFrame, value: ColumnLike, distance: int) -> DataFrame:
    shifted = chunks.select(
        "conversation",
        *alias_columns({"chunk": col("chunk") - distance, "neighbour": value}),
    )
    return chunks.join(shifted, _CHUNK_KEY, "left")


def _trace_edits(chunks: DataFrame, chunk_rows: int) -> DataFrame:
    """Trace the optimal edits in each chunk. A chunk with null boundary columns is a whole conversation."""
    defaults = {"after": list(FINAL_COSTS), "entry": START, "is_last": True}
    boundaries = [coalesce(name, lit(value)) for name, value in defaults.items()]
    trace = _apply_lattice_method(
        TurnLattice.trace,
        "array<struct<row: int, edit: string, role: string>>",
        "symbols",
        *boundaries,
    )
    # Each row needs at most four steps: two insertions, its own edit and one for its copies.
    # Two more insertions may follow the last row.
    first_step = col("chunk") * (4 * chunk_rows + 2)
    cost_map = create_map(*[lit(part) for item in EDIT_COSTS.items() for part in item])

    def build_edit(trace_step: Column, index: Column) -> Column:
        edit = trace_step["edit"]
        row = get("rows", trace_step["row"])
        n_rows = coalesce(row["n_rows"], lit(0))
        keeps_truncated = (edit != "D") & row["fault"].eqNullSafe("truncated")
        previous_role = coalesce(
            get("rows", trace_step["row"] - 1)["role"], "previous_role"
        )
        is_illegal = ~concat(
            _role_initial(previous_role), _role_initial(row["role"])
        ).isin(_VALID_ROLE_TRANSITIONS)
        fields = {
            "step": first_step + index,
            "edit": edit,
            "cost": cost_map[edit] * greatest(n_rows, lit(1))
            + TRUNCATION_COST * keeps_truncated.cast("int"),
            "role": when(edit == "K", row["role"]).otherwise(trace_step["role"]),
            "n_rows": n_rows,
            "turn": row["turn"],
            "old_role": row["role"],
            "fault": row["fault"],
            "illegal": when(is_illegal, n_rows).otherwise(0),
            "digest": row["digest"],
        }
        return struct(*alias_columns(fields))

    return chunks.withColumn("trace", trace).select(
        "conversation.conv_id", inline(transform("trace", build_edit))
    )


def _role_initial(role: Column) -> Column:
    return substring(role, 1, 1)


def _apply_lattice_method(method: Callable, ddl: str, *args: ColumnLike) -> Column:
    """Apply a ``TurnLattice`` method to each chunk in an Arrow UDF, passing arrays (cost vectors) as tuples."""
    result_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply(*columns: pa.Array) -> pa.Array:
        lattice = TurnLattice()
        chunks = zip(*[column.to_pylist() for column in columns])
        results = [
            method(
                lattice, *[tuple(arg) if isinstance(arg, list) else arg for arg in row]
            )
            for row in chunks
        ]
        return pa.array(results, result_type)

    return arrow_udf(apply, ddl)(*args)


def _hash_conversations(steps: DataFrame) -> DataFrame:
    """Compute ``audit`` and ``repaired_sha256`` for each conversation.

    Hashing is sequential, so a conversation's turns are streamed through a single task without being buffered.
    """
    columns = [
        "conv_id",
        "edit",
        "n_rows",
        concat("role", lit(":"), "text").cast("binary"),
    ]
    sorted_steps = (
        steps.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .select(*columns)
    )
    schema = StructType(
        [
            steps.schema["conv_id"],
            *StructType.fromDDL("audit string, repaired_sha256 string"),
        ]
    )
    row_type = to_arrow_type(schema)

    def summarise_conversation(conv_id, edits: Iterable[tuple]) -> tuple:
        audit = io.StringIO()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, n_rows, line in edits:
            audit.write(edit * max(n_rows, 1))
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, audit.getvalue(), digest.hexdigest()

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        summaries = (
            summarise_conversation(*conversation)
            for conversation in groupby(rows, itemgetter(0))
        )
        while output_rows := list(islice(summaries, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return sorted_steps.mapInArrow(summarise_partition, schema)
