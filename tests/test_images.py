import numpy as np
import pytest
from featureworks.sources.image_folders import (
    read_image_files,
    append_partitioned_by_folder,
)
from tests.frames import collect_by_key, values

SAMPLE_IMAGE = np.random.default_rng(0).integers(0, 256, (6, 6, 3)).astype(np.uint8)
IDENTITY_TRANSFORM = {
    "crop_share": 1,
    "crop_x": 0,
    "crop_y": 0,
    "angle": 0,
    "shear": 0,
    "zoom": 1,
    "flipped": False,
}


def test_image_files_are_partitioned_by_folder_with_bytes_unchanged(spark, tmp_path):
    for folder in ("cats", "dogs"):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / f"{folder} 1+1.bmp").write_bytes(folder.encode())
    (tmp_path / "in/dogs/%5Fempty").touch()
    written_df = append_partitioned_by_folder(
        read_image_files(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    actual = collect_by_key(written_df, "image", "folder", "file_bytes")
    assert actual.pop("_empty") == ("dogs", b"")
    assert actual == {
        "cats 1+1.bmp": ("cats", b"cats"),
        "dogs 1+1.bmp": ("dogs", b"dogs"),
    }


def _encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf. Tags, integers and lengths must fit in a one-byte varint."""
    return b"".join(
        (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )
        for number, value in fields
    )


def _channel_mean_onnx_model() -> bytes:
    """Return a serialized ONNX model with the single node ``y = GlobalAveragePool(x)``."""
    float_tensor_type = _encode_protobuf((1, _encode_protobuf((1, 1))))
    node = _encode_protobuf((1, b"x"), (2, b"y"), (4, b"GlobalAveragePool"))
    x, y = (
        _encode_protobuf((1, name), (2, float_tensor_type)) for name in (b"x", b"y")
    )
    return _encode_protobuf(
        (1, 8),
        (7, _encode_protobuf((1, node), (2, b"means"), (11, x), (12, y))),
        (8, _encode_protobuf((2, 13))),
    )
