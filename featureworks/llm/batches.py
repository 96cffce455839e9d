"""Texts and their words as Arrow and NumPy arrays inside a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_SPLIT_CHUNK_BYTES = 1 << 20


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text's bytes; none for a null."""
    return list(iter_utf8_bytes(texts))


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Like ``utf8_bytes``, copying only one text at a time."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut so that a slice exceeds ``text_bytes`` by less than its last ``text``."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        firsts = np.flatnonzero(np.diff(starts // text_bytes, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch[first:end]


def _chunk_texts(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """At least one run of texts, each of which exceeds ``size`` by less than its last."""
    run, waiting = [], 0
    for text in texts:
        if waiting >= size:
            yield run
            run, waiting = [], 0
        run.append(text)
        waiting += len(text)
    yield run


@dataclass(frozen=True)
class Words:
    """Texts cut into words, so that costly work is done once per ``distinct`` word.

    ``codes`` has the place in ``distinct`` of every word in reading order, and text ``n`` owns the words from
    ``bounds[n]`` to ``bounds[n + 1]``. No byte is left out: a word begins with the spaces before it.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Iterable[bytes], starts_word: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """``starts_word`` marks the bytes at which to cut. Texts are parted in any case.

        Cutting takes many times the room of the texts, so a few are cut at a time and their words are then merged.
        """
        parts = [
            cls._of_few(few, starts_word)
            for few in _chunk_texts(texts, _SPLIT_CHUNK_BYTES)
        ]
        merged = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
        places = np.split(
            merged.indices.to_numpy(), np.cumsum([len(part.distinct) for part in parts])
        )
        bounds = lengths_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        codes = np.empty(bounds[-1], np.int32)
        for part, own, first in zip(
            parts, places, lengths_to_offsets([len(part.codes) for part in parts])
        ):
            codes[first : first + len(part.codes)] = own[part.codes]
        return cls(merged.dictionary, codes, bounds)

    @classmethod
    def _of_few(
        cls, texts: list[bytes], starts_word: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        cuts = np.append(starts_word(np.frombuffer(data, np.uint8)), True)
        cuts[text_offsets] = True
        offsets = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        codes = coded.indices.to_numpy().astype(
            np.min_scalar_type(len(coded.dictionary))
        )
        return cls(coded.dictionary, codes, np.searchsorted(offsets, text_offsets))

    def by_length(self) -> "Words":
        """The same words with the shortest first in ``distinct``."""
        order = pc.sort_indices(pc.binary_length(self.distinct)).to_numpy()
        return Words(
            self.distinct.take(order),
            np.argsort(order).astype(np.int32)[self.codes],
            self.bounds,
        )

    def by_text(self) -> Iterator[np.ndarray]:
        """The codes of each text's words."""
        return (self.codes[first:end] for first, end in pairwise(self.bounds))


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, best first and ties in order, without sorting the rest."""
    chosen = np.arange(min(len(scores), count))
    if len(scores) > count:
        bar = np.partition(scores, -count)[-count]
        chosen = np.concatenate(
            [np.flatnonzero(scores > bar), np.flatnonzero(scores == bar)]
        )[:count]
    return chosen[np.lexsort((-chosen, scores[chosen]))[::-1]]


def gather_segments(
    values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` parts of ``values`` one after another, and their offsets in that result."""
    starts = offsets[chosen]
    lengths = offsets[chosen + 1] - starts
    placed = lengths_to_offsets(lengths)
    return (
        values[np.repeat(starts - placed[:-1], lengths) + np.arange(placed[-1])],
        placed,
    )
