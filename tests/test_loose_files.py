import pandas as pd

from featureworks.plans.images.ingest import image_manifest_ingest
from featureworks.sources import loose_files
from tests.frames import collect_by_key, make_df, values
from tests.odd_rows import encode_bitmap
from tests.test_images import SAMPLE_IMAGE


def test_list_files_recurses_and_skips_hidden_files(spark, tmp_path):
    visible_paths = ["top", "a b/100%.bmp", "a b/c/d/é", "e/empty"]
    for path in [*visible_paths, "_SUCCESS", "e/.x.crc", "_hidden/file"]:
        (tmp_path / "in #1" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in #1" / path).touch()
    (tmp_path / "in #1/nothing").mkdir()
    assert sorted(
        values(loose_files.list_files(spark, str(tmp_path / "in #1")), "path")
    ) == sorted(visible_paths)
    assert loose_files.list_files(spark, str(tmp_path / "in #1/nothing")).isEmpty()


def test_with_file_bytes_prevents_path_traversal(tmp_path, monkeypatch):
    monkeypatch.setattr(loose_files, "_BYTES_PER_BATCH", 1)
    (tmp_path / "in/sub").mkdir(parents=True)
    for path, content in {
        "outside": b"no",
        "in/sub/a.gz": b"a",
        "in/%2E%2E%2Fb": b"b",
        "in/empty": b"",
    }.items():
        (tmp_path / path).write_bytes(content)
    expected = {"sub/a.gz": b"a", "../b": b"b", "empty": b""}
    expected |= dict.fromkeys(
        [
            "../outside",
            "sub/../../outside",
            str(tmp_path / "outside"),
            "sub",
            "",
            "\0",
            None,
        ]
    )
    expected |= dict.fromkeys([f"absent {n}" for n in range(30)] + ["empty/x"])
    files_df = loose_files.with_file_bytes(
        make_df("path string", expected), str(tmp_path / "in")
    )
    assert collect_by_key(files_df, "path", "file_bytes") == expected


def test_manifest_ingest_assigns_labels_and_status_per_entry(spark, tmp_path):
    (tmp_path / "pictures").mkdir()
    (tmp_path / "manifests").mkdir()
    # The file "cut" is deliberately truncated to simulate a corrupt image.
    files = {
        "a": encode_bitmap(SAMPLE_IMAGE),
        "a,b": encode_bitmap(SAMPLE_IMAGE),
        "cut": encode_bitmap(SAMPLE_IMAGE)[:-1],
        "empty": b"",
        "unlisted": b"",
    }
    for name, content in files.items():
        (tmp_path / "pictures" / name).write_bytes(content)
    (tmp_path / "manifests/train.csv").write_text(
        'ID,Class\na,10\ncut,9\ngone,old\n"a,b",\n'
    )
    (tmp_path / "manifests/test.csv").write_text("ID\nempty\n")
    result = image_manifest_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_by_key(result, "image", "manifest", "class_index", "status") == {
        "a": ("train", 2, "ok"),
        "cut": ("train", 1, "damaged"),
        "gone": ("train", 0, "absent"),
        "a,b": ("train", None, "ok"),
        "empty": ("test", None, "empty"),
    }
    classes = pd.read_parquet(tmp_path / "out/run-0001/classes").sort_values(
        "class_index"
    )
    assert classes.category.tolist() == ["old", "9", "10"]
