"""Replace PII and credentials with realistic surrogates.

A first pass detects entities, and names detected in any text are then matched across all texts. Each surrogate is
generated from a keyed hash of its entity. Collisions are checked across the whole corpus: a surrogate is regenerated if
it matches another entity's surrogate or a real value. Only texts that contain entities are shuffled and rewritten.
"""

import hmac
import math
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import count
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    explode,
    lit,
    lower,
    max_by,
    min_by,
    sha2,
    struct,
    substring,
    when,
)

from featureworks.functions.columns import alias_columns, comparison_key
from featureworks.llm.batches import slice_batches, utf8_bytes
from featureworks.llm.expressions import extract_matches
from featureworks.llm.person_names import NAME_KINDS, NamePart, NameRecognizer
from featureworks.llm.pii_formats import FORMATS, cased_like
from featureworks.llm.rows import ROW_KEY, row_key, unwrap_rows, wrap_rows
from featureworks.operators.joins import Lookup, enrich, semi_join, bloom_might_contain
from featureworks.sources.workspace import Scratch, stored

_ENTITY_KEY = ["kind", "value", "gender"]
_SLICE_BYTES = 4 << 20
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_REPLACED_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# Matches a name-like word, whether or not it is capitalised.
_WORD_PATTERN = r"\p{L}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++){0,8}"


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    gender: str = ""


def find_mentions(
    text: str,
    recognizer: NameRecognizer,
    known_names: Mapping[str, NamePart] | None = None,
) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, including any ``known_names``, sorted by offset."""
    mentions = []
    for kind, fmt in FORMATS.items():
        if any(map(text.__contains__, fmt.cues)):
            spans = [
                match.span(match.lastindex) for match in fmt.pattern.finditer(text)
            ]
            detected = [
                Mention(start, end, kind, value)
                for start, end in spans
                if (value := fmt.value(text[start:end]))
            ]
            text = _replace_mentions(
                text,
                detected,
                ["\n" * (mention.end - mention.start) for mention in detected],
            )
            mentions += detected
    mailboxes = [
        mention.value.partition("@")[0]
        for mention in mentions
        if mention.kind == "email"
    ]
    for (kind, gender), start, end in recognizer.find(text, mailboxes, known_names):
        mentions.append(Mention(start, end, kind, text[start:end].lower(), gender))
    return sorted(mentions)


def replace_pii(
    docs: DataFrame,
    key: bytes | None = None,
    recognizer: NameRecognizer | None = None,
    name_table: DataFrame | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add ``replaced``: their kinds and character spans in the new text.

    Covers names, email, IP and MAC addresses, phone, card, account and social security numbers, passwords, tokens and
    keys. Surrogates preserve gender, script and format, and have valid check digits. All mentions of an entity map to
    the same surrogate regardless of document or formatting, distinct entities get distinct surrogates, and no surrogate
    equals a real value of its kind detected in the corpus. On a collision, the smaller value takes precedence.

    A name that ``recognizer`` detects in one text is replaced wherever it is capitalised, unless more texts use it in
    lower case, as a common word. The same applies to every ``name`` in ``name_table``, which can be of any size; in
    that table, a non-null ``gender`` marks a given name and null marks a surname.

    Keep ``key`` secret. It defaults to a digest of all entities, which can only be computed from the original corpus,
    provided it contains many entities; surrogates then change with the corpus. Texts without entities, including null
    and empty ones, are unchanged. Ids do not affect the result, duplicate rows produce identical output, and empty
    input gives empty output. Other columns are preserved; an existing ``replaced`` column is overwritten.
    """
    recognizer = recognizer or NameRecognizer()
    texts = docs.select(*row_key(), col("text").alias("text"))
    schema = "id_hash long, text_hash long, kind string, value string, gender string"
    with Scratch(docs.sparkSession, release_shuffles=True) as scratch:
        detected = scratch.table(
            texts.mapInArrow(
                lambda batches: _detect_entities(batches, recognizer), schema
            )
        )
        occurrences = _propagate_names(detected, texts, name_table, scratch)
        entities = scratch.table(occurrences.select(*_ENTITY_KEY).distinct())
        surrogates = Lookup(
            _assign_surrogates(
                entities, key or _derive_key(entities), recognizer, scratch
            ),
            _ENTITY_KEY,
        )
        surrogate_set = collect_set(struct("kind", "value", "surrogate")).alias(
            "surrogates"
        )
        surrogates_by_row = stored(
            enrich(occurrences, surrogates).groupBy(*ROW_KEY).agg(surrogate_set)
        )
    rows = wrap_rows(docs, *row_key())
    might_have_pii = bloom_might_contain(surrogates_by_row, "text_hash")
    candidates = rows.where(might_have_pii).join(surrogates_by_row, ROW_KEY, "left")
    candidates = candidates.withColumn(
        "new", _rewrite_text(col("row.text"), col("surrogates"), recognizer)
    )
    unchanged = unwrap_rows(
        rows.where(~might_have_pii),
        {"text": col("row.text"), "replaced": array().cast(_SPANS_SCHEMA)},
    )
    output_columns = {
        "text": coalesce("new.text", "row.text"),
        "replaced": col("new.replaced"),
    }
    return unwrap_rows(candidates, output_columns).union(unchanged)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in utf8_bytes(texts))


def _detect_entities(
    batches: Iterable[pa.RecordBatch], recognizer: NameRecognizer
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        texts = enumerate(_decode_texts(batch["text"]))
        if detected := {
            (row, *mention[2:])
            for row, text in texts
            for mention in find_mentions(text, recognizer)
        }:
            rows, *entities = map(list, zip(*sorted(detected)))
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ROW_KEY}
                | dict(zip(_ENTITY_KEY, entities))
            )


def _propagate_names(
    detected: DataFrame,
    texts: DataFrame,
    name_table: DataFrame | None,
    scratch: Scratch,
) -> DataFrame:
    """Resolve each name to one kind and gender, match it across all texts, and return the entities of each row."""
    is_name = col("kind").isin(*NAME_KINDS)
    gender = col("gender")
    votes = (
        detected.where(is_name)
        .groupBy(*_ENTITY_KEY)
        .agg(F.count("*").cast("double").alias("votes"))
    )
    if name_table is not None:
        kind = when(gender.isNull(), "surname").otherwise("given_name")
        votes = votes.union(
            name_table.select(
                kind, lower("name"), coalesce(gender, lit("")), lit(math.inf)
            )
        )
    best_label = max_by(
        struct("kind", "gender"),
        comparison_key([gender != "", "votes", "kind", "gender"]),
    )
    names = scratch.table(
        votes.groupBy("value").agg(best_label.alias("name")).select("value", "name.*")
    )
    if names.isEmpty():
        return detected

    words = texts.select(
        *ROW_KEY,
        explode(array_distinct(extract_matches(col("text"), _WORD_PATTERN))).alias(
            "word"
        ),
    )
    is_capitalised = col("word").rlike(r"^\p{Lu}")
    matches = scratch.table(
        semi_join(words.withColumn("value", lower("word")), names, ["value"])
    )
    proper_nouns = (
        matches.groupBy("value")
        .agg(avg(is_capitalised.cast("int")).alias("share"))
        .where("share >= 0.5")
    )
    occurrences = [
        detected.where(is_name),
        semi_join(matches.where(is_capitalised), proper_nouns, ["value"]),
    ]
    occurrences = reduce(
        DataFrame.union, (df.select(*ROW_KEY, "value") for df in occurrences)
    )
    return scratch.table(
        detected.where(~is_name).unionByName(
            enrich(occurrences, Lookup(names, ["value"]))
        )
    )


def _derive_key(entities: DataFrame) -> bytes:
    digest = sha2(concat_ws(":", *_ENTITY_KEY), 256)
    digest_chunks = [
        conv(substring(digest, 1 + 15 * n, 15), 16, 10).cast("bigint") for n in range(4)
    ]
    return repr(tuple(entities.agg(*map(bit_xor, digest_chunks)).first())).encode()


def generate_surrogate(
    kind: str,
    value: str,
    gender: str,
    attempt: int,
    key: bytes,
    recognizer: NameRecognizer,
) -> str:
    """Generate a deterministic candidate surrogate for the given entity and attempt number."""
    random = Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))
    if kind == "given_name":
        return recognizer.invent_given_name(value, gender, random, attempt)
    return (recognizer.invent_surname if kind == "surname" else FORMATS[kind].invent)(
        value, random, attempt
    )


def _candidate_surrogate(
    attempt: int, key: bytes, recognizer: NameRecognizer
) -> Column:
    @arrow_udf("string")
    def generate_candidates(*columns: pa.Array) -> pa.Array:
        entities = zip(*[column.to_pylist() for column in columns])
        return pa.array(
            [
                generate_surrogate(*entity, attempt, key, recognizer)
                for entity in entities
            ],
            pa.string(),
        )

    return generate_candidates(*_ENTITY_KEY)


def _assign_surrogates(
    entities: DataFrame, key: bytes, recognizer: NameRecognizer, scratch: Scratch
) -> DataFrame:
    """Assign each entity a ``surrogate``, retrying on collisions. Given names and surnames share one namespace."""
    namespace = when(col("kind").isin(*NAME_KINDS), "name").otherwise(col("kind"))
    reserved = entities.select(
        *alias_columns({"rivals": namespace, "surrogate": "value"})
    )
    pending = entities
    assigned = []
    for attempt in count():
        candidates = pending.withColumns(
            {
                "rivals": namespace,
                "surrogate": _candidate_surrogate(attempt, key, recognizer),
            }
        )
        deduplicated = candidates.groupBy(*reserved.columns).agg(
            min_by(struct(*_ENTITY_KEY), "value").alias("entity")
        )
        assigned.append(
            scratch.table(
                deduplicated.join(reserved, reserved.columns, "anti").select(
                    "entity.*", *reserved.columns
                )
            )
        )
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.union, assigned).drop("rivals")
        reserved = reserved.union(assigned[-1].select(*reserved.columns))
        pending = scratch.table(pending.join(assigned[-1], _ENTITY_KEY, "anti"))


def _rewrite_text(
    text: Column, surrogates: Column, recognizer: NameRecognizer
) -> Column:
    """Return a struct of the rewritten ``text`` (null if unchanged) and the ``replaced`` spans."""

    def rewrite_row(original: str, entities: list[dict]) -> dict:
        surrogate_map = {
            (entity["kind"], entity["value"]): entity["surrogate"]
            for entity in entities
        }
        known_names = {
            value: NamePart(kind) for kind, value in surrogate_map if kind in NAME_KINDS
        }
        mentions = (
            find_mentions(original, recognizer, known_names) if surrogate_map else []
        )
        replacements = []
        spans = []
        shift = 0
        for start, end, kind, value, _ in mentions:
            formatter = FORMATS[kind].write if kind in FORMATS else cased_like
            replacements.append(
                formatter(surrogate_map[kind, value], original[start:end])
            )
            spans.append(
                {
                    "kind": kind,
                    "start": start + shift,
                    "end": start + shift + len(replacements[-1]),
                }
            )
            shift += len(replacements[-1]) - (end - start)
        return {
            "text": (
                _replace_mentions(original, mentions, replacements)
                if mentions
                else None
            ),
            "replaced": spans,
        }

    @arrow_udf(f"text string, replaced {_SPANS_SCHEMA}")
    def rewrite_batch(texts: pa.Array, entities: pa.Array) -> pa.Array:
        rows = [
            rewrite_row(original, row_entities or [])
            for original, row_entities in zip(
                _decode_texts(texts), entities.to_pylist()
            )
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "replaced": _REPLACED_ARROW_TYPE})
        )

    return rewrite_batch(text, surrogates)


def _replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    parts, prev_end = [], 0
    for mention, replacement in zip(mentions, replacements):
        parts += [text[prev_end : mention.start], replacement]
        prev_end = mention.end
    return "".join([*parts, text[prev_end:]])
