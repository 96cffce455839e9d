"""N-best SentencePiece segmentation of whole texts, and decoding of token ids back to text.

Pieces never cross word boundaries, so the lattice of a text is a chain of word lattices. A task runs the Viterbi pass
once per distinct word. The n best paths of a text can differ from its best path only in the n - 1 words with the
smallest margin between their top two paths, so the A* search in ``piece_lattice`` covers only those and stays exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from featureworks.llm.batches import (
    SPACE,
    Words,
    gather_segments,
    highest,
    slice_batches,
    lengths_to_offsets,
    utf8_bytes,
)
from featureworks.llm.piece_lattice import PieceLattice
from featureworks.sources import files

# Fixed-point scale for converting log probabilities to integer scores.
SCORE_SCALE = 1 << 20
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
_FALLBACK_PENALTY = 10.0
_SLICE_BYTES = 32 << 20
_IDS_PER_BATCH = 1 << 20


def _with_leading_space(text: bytes) -> bytes:
    return text and b" " + text


def _normalize_text(model: SentencePieceProcessor, text: bytes) -> bytes:
    return (
        model.normalize(text.decode(errors="replace"))
        .replace(_SPACE_MARK, " ")
        .encode()
    )


class PieceModel:
    """A tokenizer vocabulary. ``pieces`` maps each piece, written with plain spaces, to its id and log probability.

    Out-of-vocabulary characters fall back to ``byte_ids``, the ids of the 256 bytes. Without byte fallback, each run
    of such characters is encoded as a single ``unknown_id``. ``preprocess`` is applied to each text before
    segmentation; the default only prepends a space.
    """

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: Sequence[int] = (),
        unknown_id: int | None = None,
        preprocess: Callable[[bytes], bytes] = _with_leading_space,
    ):
        if len(byte_ids) != (256 if unknown_id is None else 0):
            raise ValueError(
                "expected either the ids of all 256 bytes or an id for unknown characters"
            )
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("expected a vocabulary whose pieces do not span words")
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._prepare = preprocess
        scaled = {
            piece: (piece_id, round(score * SCORE_SCALE))
            for piece, (piece_id, score) in pieces.items()
        }
        fallback_score = min(score for _, score in scaled.values()) - round(
            _FALLBACK_PENALTY * SCORE_SCALE
        )
        self.lattice = PieceLattice(scaled, self._spell, fallback_score)
        surfaces = {piece_id: piece.encode() for piece, (piece_id, _) in pieces.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        } or {unknown_id: _UNKNOWN_SURFACE}
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(max(surfaces) + 1)],
            pa.binary(),
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to UTF-8 bytes, skipping control ids and ids outside the vocabulary."""
        surfaces = self._surfaces.take(ids[(ids >= 0) & (ids < len(self._surfaces))])
        _, offsets, data = surfaces.buffers()
        return (
            data[: np.frombuffer(offsets, np.int32)[len(surfaces)]]
            .to_pybytes()
            .removeprefix(b" ")
        )

    def segment(
        self, texts: list[bytes], n: int
    ) -> Iterator[list[tuple[float, np.ndarray]]]:
        """Yield the ``n`` best segmentations of each text as (log probability, ids) pairs."""
        words = Words.of(list(map(self._prepare, texts)), _word_start_mask).by_length()
        scores, margins, lengths, ids = self.lattice.best_of_each(
            map(_decode_word, words.distinct)
        )
        offsets = lengths_to_offsets(lengths)

        for codes in words.by_text():
            best_ids, starts = gather_segments(ids, offsets, codes)
            candidates = np.sort(highest(-margins[codes], n - 1))
            fixed_score = int(scores[codes].sum() - scores[codes[candidates]].sum())
            parts = np.split(
                best_ids,
                np.column_stack([starts[candidates], starts[candidates + 1]]).ravel(),
            )
            paths = self.lattice.best_paths(
                [
                    _decode_word(words.distinct[code])
                    for code in codes[candidates].tolist()
                ]
            )
            segmentations = []
            for score, ids_by_word in islice(paths, n):
                parts[1::2] = ids_by_word
                segmentations.append(
                    ((fixed_score + score) / SCORE_SCALE, self._joined(parts))
                )
            yield segmentations

    def _spell(self, character: str) -> tuple[int, ...]:
        if self._unknown_id is not None:
            return (self._unknown_id,)
        return tuple(
            self._byte_ids[byte] for byte in character.encode(errors="surrogateescape")
        )

    def _joined(self, parts: list[Sequence[int]]) -> np.ndarray:
        ids = np.concatenate(parts, dtype=np.int32)
        if self._unknown_id is None:
            return ids
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_start = data == SPACE
    is_start[1:] &= data[:-1] != SPACE
    return is_start


def _decode_word(word: pa.Scalar) -> str:
    return word.as_py().decode(errors="surrogateescape")


def load_piece_model(
    spark: SparkSession, path: str, normalise: bool = False
) -> PieceModel:
    """Load a SentencePiece model from any file system accessible to Spark.

    Unigram scores are already log probabilities. A BPE model stores only merge ranks, so log probabilities are
    estimated with Zipf's law; the best path can then differ from greedy BPE encoding.

    With ``normalise``, the model's character and whitespace normalisation is applied first. Models trained with
    normalisation require this, but the ids then decode to the normalised text rather than the original.
    """
    model = SentencePieceProcessor(model_proto=files.read_bytes(spark, path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic = math.fsum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic) for rank in ranks]
    pieces = [model.id_to_piece(piece_id).replace(_SPACE_MARK, " ") for piece_id in ids]
    byte_ids = list(
        filter(
            model.is_byte, (model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        )
    )
    preprocess = partial(_normalize_text, model) if normalise else _with_leading_space
    return PieceModel(
        dict(zip(pieces, zip(ids, scores))),
        byte_ids,
        None if byte_ids else model.unk_id(),
        preprocess,
    )


def encode_n_best(docs: DataFrame, model: PieceModel, n: int) -> DataFrame:
    """Return one row per ``doc_id`` and ``rank`` (1 to ``n``), with the segmentation's ``log_probability`` and ``ids``.

    Texts with fewer segmentations produce fewer rows; a null or empty text produces one row with empty ``ids``. Tie
    order depends only on the text. ``lossless`` is true if the ids decode to exactly the input text. Rows are encoded
    independently, so null and duplicate document ids pass through unchanged, and empty input gives empty output.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            texts = utf8_bytes(batch["text"])
            buffer = []
            num_ids = 0
            for row, paths in enumerate(model.segment(texts, n)):
                for rank, (score, ids) in enumerate(paths, start=1):
                    buffer.append(
                        (row, rank, score, ids, model.decode(ids) == texts[row])
                    )
                    num_ids += len(ids)
                if num_ids >= _IDS_PER_BATCH or row == len(batch) - 1:
                    yield _build_path_batch(batch["doc_id"], buffer)
                    buffer, num_ids = [], 0

    texts = docs.select(col("doc_id").alias("doc_id"), col("text").alias("text"))
    result_fields = StructType.fromDDL(
        "rank int, log_probability double, ids array<int>, lossless boolean"
    )
    return texts.mapInArrow(
        encode, StructType([texts.schema["doc_id"], *result_fields])
    )


def _build_path_batch(
    doc_ids: pa.Array, paths: list[tuple[int, int, float, np.ndarray, bool]]
) -> pa.RecordBatch:
    row_indices, ranks, scores, ids, lossless = map(list, zip(*paths))
    offsets = lengths_to_offsets([len(path_ids) for path_ids in ids]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "rank": pa.array(ranks, pa.int32()),
            "log_probability": scores,
            "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
            "lossless": lossless,
        }
    )


def decoded(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null arrays stay null, null ids are skipped, invalid UTF-8 is replaced."""

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = (
            model.decode(row.values.drop_null().to_numpy()) if row.is_valid else None
            for row in rows
        )
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )

    return decode(ids)
