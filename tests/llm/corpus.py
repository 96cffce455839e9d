"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.frames import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "x",
    "\0",
    "é\u00a0É \u2003ß",
    "😀 😀 😀 😀",
    "a\r\nb\r\n",
    "▁ ▁▁a",
]
# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "id_hash",
    "block",
    "digest",
    "draw",
    "dropped",
    "new",
    "others",
    "a.b",
    "with space",
]


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return make_df("doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_text(draw: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(make_word(draw.randrange(vocabulary)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "".join(
        ["ka", "lo", "mi", "ne", "su", "ré", "to", "vi", "zu", "an"][int(digit)]
        for digit in str(word_id)
    )


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[draw.randrange(len(words))] = make_word(draw.randrange(10**6))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()
