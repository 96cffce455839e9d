import json
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from featureworks.cli import main
from featureworks.plans.resorts.ingest import ingest_reservations
from featureworks.sources import files
from featureworks.sources.batch_table import BatchTable
from featureworks.sources.csv_files import read_csv, write_csv
from featureworks.sources.outputs import JobOutput, feature_checkpoint
from featureworks.sources.tables import SCHEMAS
from featureworks.sources.workspace import materialize, get_checkpoint_dir
from tests.frames import collect_by_key, make_df, values


def test_csv_round_trip_preserves_special_characters_and_arrays(spark, tmp_path):
    # Synthetic strings covering CSV quoting, escaping and encoding edge cases.
    texts = [
        "a,b",
        '"',
        '""',
        '\\"',
        "\\",
        "\r",
        "\r\n",
        "\n\n",
        " x ",
        "#x",
        "é😀",
        "\0",
        None,
    ]
    ddl = "t string, list array<string>"
    write_csv(
        make_df(ddl, [(text, [text, ""]) for text in texts]), str(tmp_path / "csv")
    )
    loaded_df = read_csv(spark, str(tmp_path / "csv"), ddl, free_text=True)
    assert collect_by_key(loaded_df, "t", "list") == {
        text: [text, ""] for text in texts
    }


def test_write_csv_preserves_sort_order_across_part_files(spark, tmp_path):
    write_csv(spark.range(500).repartition(4), str(tmp_path / "csv"), order_by=["id"])
    part_files = sorted((tmp_path / "csv").glob("*.csv"))
    assert pd.concat(map(pd.read_csv, part_files)).id.tolist() == list(range(500))


def test_read_csv_infers_types_and_fails_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a;b\n1;x\n")
    assert read_csv(spark, str(tmp_path), sep=";").dtypes == [
        ("a", "int"),
        ("b", "string"),
    ]
    for mismatched_schema in ("a int, b int", "b string, a string"):
        with pytest.raises(Py4JJavaError):
            read_csv(spark, str(tmp_path), mismatched_schema, sep=";").collect()


def test_malformed_reservation_is_quarantined_with_raw_record(spark, tmp_path):
    # Synthetic reservations; the second has a non-numeric room night count.
    header = ",".join(StructType.fromDDL(SCHEMAS["reservations"]).names)
    records = [
        f"{name},,,01/01/18,02/01/18,2018-1-3{',' * 10}{nights},,"
        for name, nights in [("a", 1), ("b", "x")]
    ]
    (tmp_path / "in.csv").write_text("\n".join([header, *records, ""]))
    result_df = ingest_reservations(
        str(tmp_path / "in.csv"), JobOutput(spark, str(tmp_path))
    )
    assert collect_by_key(result_df, "reservation_id", "status") == {
        "a": "ok",
        "b": "malformed",
    }
    assert (
        pd.read_parquet(tmp_path / "run-0001" / "quarantine").raw_record.tolist()
        == records[1:]
    )


def test_rerun_does_not_overwrite_previous_output(spark, tmp_path):
    for run_number in (1, 2):
        JobOutput(spark, str(tmp_path)).report("figures", {"run": run_number})
    reports = sorted(tmp_path.glob("run-*/reports/figures.json"))
    assert [json.loads(report.read_text()) for report in reports] == [
        {"run": 1},
        {"run": 2},
    ]


def test_checkpoint_is_rebuilt_if_incomplete_and_reused_if_complete(spark, tmp_path):
    failing_df = spark.range(9).select(
        assert_true(col("id") < 8).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="is not true"):
        feature_checkpoint(spark, str(tmp_path), lambda: failing_df)
    assert feature_checkpoint(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    assert (
        feature_checkpoint(
            spark, str(tmp_path), lambda: pytest.fail("built again")
        ).count()
        == 3
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(200_000))
    assert (
        all(spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles())
        and df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)


def _counts(spark, folder: Path, **settings) -> BatchTable:
    return BatchTable(spark, str(folder), "k string, n bigint", ["k"], **settings)


def test_accumulate_is_idempotent_across_replays_and_restarts(spark, tmp_path):
    batch_df = make_df("k string, n bigint", [("a", 1), (None, 1)])
    for batch_id in ([0, "2024-01-01"], [0, "2024-01-02"], [0, "2024-01-01"]):
        _counts(spark, tmp_path).accumulate(batch_id, batch_df, {"n": F.sum("n")})
    assert collect_by_key(_counts(spark, tmp_path).read(), "k", "n") == {
        "a": 2,
        None: 2,
    }


def test_uncommitted_batch_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    batch_df = make_df("k string, n bigint", [("a", 1)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        _counts(spark, tmp_path).write(0, batch_df)
    table = _counts(spark, tmp_path, merge={"n": F.sum("n")})
    assert table.read().count() == 0
    table.write(0, batch_df)
    assert values(table.read(), "n") == [1]


def test_compaction_preserves_totals_and_directories_from_previous_runs(
    spark, tmp_path
):
    batch_df = make_df("k string, n bigint", [("a", 1)])
    settings = {"merge": {"n": F.sum("n")}, "folders_per_level": 2}
    _counts(spark, tmp_path, **settings).write(0, batch_df)
    (previous_run_dir,) = tmp_path.glob("rows-*")
    table = _counts(spark, tmp_path, **settings)
    for batch_id in range(1, 5):
        table.write(batch_id, batch_df)
    assert values(table.read(), "n") == [5]
    assert previous_run_dir.exists() and len(list(tmp_path.glob("rows-*"))) == 3
    assert sorted(
        files.read_json(spark, str(max((tmp_path / "log").glob("0*"))))[
            "folders"
        ].values()
    ) == [0, 2]


def test_compaction_preserves_upsert_and_append_semantics(spark, tmp_path):
    keyed_table = _counts(spark, tmp_path / "keyed", folders_per_level=2)
    append_table = BatchTable(
        spark, str(tmp_path / "appended"), "k string, n bigint", folders_per_level=2
    )
    for batch_id in range(6):
        for table in (keyed_table, append_table):
            table.write(batch_id, make_df("k string, n bigint", [("a", -batch_id)]))
    assert values(keyed_table.read(), "n") == [-5] and sorted(
        values(append_table.read(), "n")
    ) == list(range(-5, 1))


def test_lookup_prunes_partitions_and_layout_change_is_rejected(spark, tmp_path):
    table = _counts(spark, tmp_path, partition="length(k)")
    table.write(
        0, make_df("k string, n bigint", [("a", 1), ("bb", 2), ("cc", 3), ("ddd", 4)])
    )
    matched_df = table.read(matching=make_df("k string", ["bb"]))
    assert values(matched_df, "n") == [2] and all(
        "/part=2/" in path for path in matched_df.inputFiles()
    )
    with pytest.raises(ValueError, match="another layout"):
        _counts(spark, tmp_path)


def test_cli_lists_and_runs_jobs(small_dir, tmp_path, capsys):
    main(["list"])
    assert "score_blend: Blend" in capsys.readouterr().out
    main(["run", "score_blend", small_dir, str(tmp_path)])
    run_dir = Path(capsys.readouterr().out.strip())
    exported_pdf = pd.concat(map(pd.read_csv, (run_dir / "blends").glob("*.csv")))
    assert sorted(exported_pdf.policy_id) == sorted(
        pd.read_parquet(run_dir / "result").policy_id
    )


def test_cli_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_words", "in", "out", "trees=3"])
    assert "no option trees; it takes ['k']" in capsys.readouterr().err
