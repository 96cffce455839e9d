import colorsys
import struct

import numpy as np
import pandas as pd

from tests.job_properties.outcome import Outcome, assert_proportion, to_matrix


def _decode_bitmap(content: bytes | None) -> np.ndarray | None:
    """Decode a BMP pixel by pixel, returning ``None`` unless it is a complete, uncompressed 24-bit bitmap."""
    if not content or len(content) < 54 or content[:2] != b"BM":
        return None
    start, _, width, height, _, bits, compression = struct.unpack_from(
        "<IIiiHHI", content, 10
    )
    stride = -(-3 * width // 4) * 4
    if (
        (bits, compression) != (24, 0)
        or width < 1
        or not 0 < stride * abs(height) <= len(content) - start
    ):
        return None
    rows = range(height - 1, -1, -1) if height > 0 else range(-height)
    offsets = [
        [start + row * stride + 3 * column for column in range(width)] for row in rows
    ]
    return np.array(
        [
            [list(content[offset : offset + 3])[::-1] for offset in line]
            for line in offsets
        ],
        dtype=float,
    )


def _load_readable_images(outcome: Outcome) -> pd.DataFrame:
    files = outcome.query("SELECT * FROM image_files").set_index("image")
    return files.assign(decoded=files.file_bytes.map(_decode_bitmap)).dropna(
        subset="decoded"
    )


def _resize_1d(values: np.ndarray) -> np.ndarray:
    return np.interp(
        (np.arange(48) + 0.5) * len(values) / 48 - 0.5, np.arange(len(values)), values
    )


def image_tensors(outcome: Outcome) -> None:
    outcome.has_columns("SELECT image FROM image_files")
    outcome.always("readable OR coalesce(width, height, block_means[1]) IS NULL")
    readable_rows = outcome.rows[outcome.rows.readable]
    files = _load_readable_images(outcome)
    assert set(readable_rows.image) == set(files.index)
    for row in readable_rows.itertuples():
        pixels = files.decoded[row.image]
        assert (row.height, row.width) == pixels.shape[:2]
        resized = np.apply_along_axis(
            _resize_1d, 1, np.apply_along_axis(_resize_1d, 0, pixels)
        )
        tensor = (resized[3:45, 3:45] / 255 - [0.485, 0.456, 0.406]) / [
            0.229,
            0.224,
            0.225,
        ]
        expected = tensor.reshape(3, 14, 3, 14, 3).mean(axis=(1, 3)).ravel()
        np.testing.assert_allclose(row.block_means, expected, atol=1e-10)


def image_augmentation(outcome: Outcome) -> None:
    files = _load_readable_images(outcome).query("1 <= category <= 5")
    actual_keys = sorted(zip(outcome.rows.image, outcome.rows.copy_no))
    assert actual_keys == [
        (name, copy_no) for name in sorted(files.index) for copy_no in (1, 2, 3)
    ]
    outcome.always(
        """
        crop_share BETWEEN 0.8 AND 1 AND abs(angle) <= 15 AND abs(shear) <= 0.1 AND zoom BETWEEN 0.9 AND 1.1"""
    )
    assert_proportion(outcome.rows.flipped, 0.5)
    for name, copies in outcome.rows.groupby("image"):
        source = files.decoded[name].reshape(-1, 3)
        colours = np.frombuffer(b"".join(copies.pixels), np.uint8).reshape(
            3 * 48 * 48, 3
        )
        assert ((source.min(axis=0) <= colours) & (colours <= source.max(axis=0))).all()
        assert np.ptp(source, axis=1).any() or not np.ptp(colours, axis=1).any()
        assert copies.pixels.is_unique or not np.ptp(source, axis=0).any()


def _check_class_predictions(
    outcome: Outcome, scores_col: str, valid_share: float, bar: float
) -> pd.DataFrame:
    files = _load_readable_images(outcome)
    assert sorted(outcome.rows.image) == sorted(files.index)
    rows = outcome.rows.join(files, on="image")
    assert (rows.labelled == rows.category.between(1, 5)).all()
    outcome.has_holdout(valid_share)
    class_scores = to_matrix(rows[scores_col], 5)
    assert (
        np.isfinite(class_scores).all()
        and (class_scores.argmax(axis=1) + 1 == rows.predicted).all()
    )
    for indices in rows.groupby("file_bytes").indices.values():
        assert np.ptp(class_scores[indices], axis=0).max() < 1e-9
    valid = rows[rows.split == "valid"]
    outcome.exceeds(
        "accuracy",
        (valid.predicted == valid.category).mean(),
        bar,
        rows.labelled.sum() >= 200,
    )
    return rows


def image_class_prediction(outcome: Outcome) -> None:
    rows = _check_class_predictions(outcome, "probabilities", valid_share=0.2, bar=0.55)
    assert list(zip(rows.height, rows.width)) == [
        pixels.shape[:2] for pixels in rows.decoded
    ]
    outcome.always(
        "abs(list_sum(probabilities) - 1) < 1e-9 AND list_min(probabilities) >= 0"
    )


def image_transfer_learning(outcome: Outcome) -> None:
    _check_class_predictions(outcome, "probabilities", valid_share=0.2, bar=0.7)


def kernel_svm_classes(outcome: Outcome) -> None:
    _check_class_predictions(outcome, "margins", valid_share=0.15, bar=0.5)


def image_folder_ingest(outcome: Outcome) -> None:
    outcome.has_columns(
        """
        SELECT image, if(listed_in = 'test', 'test', 'train/images_' || category) AS folder,
            octet_length(file_bytes) AS n_bytes,
            if(folder = 'test', NULL, dense_rank() OVER (PARTITION BY listed_in ORDER BY folder) - 1)::INT
                AS class_index
        FROM image_files
        WHERE file_bytes IS NOT NULL AND (listed_in = 'test' OR listed_in = 'train' AND category BETWEEN 1 AND 5)"""
    )
    outcome.always("readable OR coalesce(width, height, brightness) IS NULL")
    files = _load_readable_images(outcome)
    assert (outcome.rows.readable == outcome.rows.image.isin(files.index)).all()
    for row in outcome.rows[outcome.rows.readable].itertuples():
        pixels = files.decoded[row.image]
        assert (row.height, row.width) == pixels.shape[:2] and abs(
            row.brightness - pixels.mean() / 255
        ) < 1e-12


def image_manifest_ingest(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT image, listed_in AS manifest, octet_length(file_bytes) AS n_bytes,
            if(listed_in = 'train' AND category IS NOT NULL,
                dense_rank() OVER (PARTITION BY listed_in ORDER BY category NULLS LAST) - 1, NULL)::INT AS class_index
        FROM image_files WHERE listed_in IN ('train', 'test')""")
    outcome.always("status = 'ok' OR coalesce(width, height, channel_means[1]) IS NULL")
    rows = outcome.rows
    files = _load_readable_images(outcome)
    status_conditions = [
        rows.n_bytes.isna(),
        rows.n_bytes == 0,
        rows.image.isin(files.index),
    ]
    assert (
        rows.status
        == np.select(status_conditions, ["absent", "empty", "ok"], "damaged")
    ).all()
    for row in rows[rows.status == "ok"].itertuples():
        pixels = files.decoded[row.image]
        assert (row.height, row.width) == pixels.shape[:2]
        np.testing.assert_allclose(row.channel_means, pixels.mean(axis=(0, 1)) / 255)
    for row in (
        pd.read_parquet(outcome.run / "images").itertuples() if outcome.run else []
    ):
        resized = np.apply_along_axis(
            _resize_1d, 1, np.apply_along_axis(_resize_1d, 0, files.decoded[row.image])
        )
        np.testing.assert_allclose(row.tensor, resized.ravel() / 255, atol=1e-6)


def reference_colour_jitter(pixels: np.ndarray, jitter) -> np.ndarray:
    def luma(colour: np.ndarray) -> float:
        return 0.299 * colour[0] + 0.587 * colour[1] + 0.114 * colour[2]

    colours = np.clip(pixels.reshape(-1, 3) * jitter.brightness, 0, 255)
    mean_luma = np.mean([luma(colour) for colour in colours.tolist()])
    result = []
    for colour in np.clip(
        mean_luma + jitter.contrast * (colours - mean_luma), 0, 255
    ).tolist():
        saturated = [
            min(max(luma(colour) + jitter.saturation * (value - luma(colour)), 0), 255)
            for value in colour
        ]
        hue, *rest = colorsys.rgb_to_hsv(*saturated)
        result += colorsys.hsv_to_rgb((hue + jitter.hue) % 1, *rest)
    return np.array(result)


def image_colour_jitter(outcome: Outcome) -> None:
    files = _load_readable_images(outcome).query("1 <= category <= 5")
    actual_keys = sorted(zip(outcome.rows.image, outcome.rows.copy_no))
    assert actual_keys == [
        (name, copy_no) for name in sorted(files.index) for copy_no in (1, 2, 3)
    ]
    jitter = (
        outcome.rows[["brightness", "contrast", "saturation", "hue"]] - [1, 1, 1, 0]
    ) / [0.2, 0.2, 0.2, 0.1]
    assert (jitter.abs() <= 1).all(axis=None) and (
        np.abs(jitter.corr() - np.eye(4)) < 0.2
    ).all(axis=None)
    assert_proportion(jitter.stack() > 0.5, 0.25)
    for row in outcome.rows.itertuples():
        pixels = files.decoded[row.image]
        assert (row.height, row.width) == pixels.shape[:2]
        np.testing.assert_allclose(
            list(row.pixels), reference_colour_jitter(pixels, row), atol=0.5001
        )
