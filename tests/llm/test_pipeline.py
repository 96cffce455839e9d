import random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from featureworks.sources.tables import SCHEMAS, table_path
from tests.frames import collect_by_key, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def make_documents_df(rows):
    records = [
        (n, text, None, "source", None if text is None else len(text))
        for n, text in rows
    ]
    return make_df(SCHEMAS["documents"], records)


@pytest.fixture
def input_dir(tmp_path) -> str:
    labels_df = make_df(
        SCHEMAS["labels"], [(n, int(n >= 40), 0) for n in range(5, 100)]
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, input_dir, tmp_path):
    rng = random.Random(0)
    # Synthetic test data: low-quality text, clean prose, duplicates and an email address.
    texts = {
        n: random_text(rng, 120).replace(" ", " | " if n < 40 else " ")
        for n in range(110)
    }
    texts |= {200 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    footer = "Subscribe to our newsletter"
    bodies = [random_text(rng, 3000) for _ in range(3)]
    texts |= {
        300: f"{bodies[0]}\n{footer}",
        301: f"{bodies[1]}\n{footer}",
        302: apply_random_edits(rng, texts[50], 1),
    }
    texts |= {303: f"{bodies[2]} jo.doe@example.org", 304: texts[51]}
    make_documents_df(texts.items()).write.parquet(table_path(input_dir, "documents"))

    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))
    *stage_dfs, _ = (
        spark.read.parquet(str(tmp_path / "out/run-0001" / name))
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == make_documents_df([]).dtypes for df in stage_dfs)
    assert all(df.where(length("text") != col("n_chars")).isEmpty() for df in stage_dfs)
    filtered, line_deduped, near_deduped, redacted = (
        collect_by_key(df, "doc_id", "text") for df in stage_dfs
    )
    assert filtered == {n: texts[n] for n in [*range(40, 110), *range(300, 305)]}
    assert line_deduped == {n: text for n, text in filtered.items() if n != 304} | {
        301: bodies[1]
    }
    assert near_deduped == {n: text for n, text in line_deduped.items() if n != 302}
    assert "jo.doe" not in redacted[303] and redacted == near_deduped | {
        303: redacted[303]
    }
    assert set(collect_by_key(packed_df.where("start = 0"), "doc_id", "length")) == set(
        redacted
    )


def test_stages_handle_null_ids_duplicate_rows_and_extra_columns(spark, input_dir):
    rng = random.Random(1)
    first = random_text(rng, 60)
    second = random_text(rng, 60)
    docs = with_conflicting_columns(
        make_documents_df([(1, first), (1, first), (None, second), (2, None)])
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("n_lines", "replaced", "kept", "component_id")}
    )
    columns = docs.columns
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = stage(spark, docs, input_dir).checkpoint()
        assert docs.columns == columns
    rows = docs.collect()
    assert_conflicting_columns_preserved(rows)
    assert sorted((row.doc_id or 0, row.text) for row in rows) == [
        (0, second),
        (1, first),
        (1, first),
    ]
    assert {value for row in rows for value in row[-4:]} == {"mine"}
    assert pack(spark, docs, input_dir).count() == 3


def test_intermediate_stages_preserve_null_and_empty_texts(spark, input_dir):
    docs = make_documents_df([(1, None), (2, None), (3, ""), (4, "")])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(stage(spark, docs, input_dir).collect()) == docs.collect()


def test_empty_input_returns_no_rows(spark, input_dir):
    make_documents_df([]).write.parquet(table_path(input_dir, "documents"))
    assert corpus_pipeline.run(spark, input_dir).count() == 0
