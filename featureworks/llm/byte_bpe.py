"""Byte-level BPE tokenization from a ``tokenizers`` JSON file, encoding each distinct word only once."""

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from featureworks.llm.batches import SPACE, Words, lengths_to_offsets
from featureworks.sources import files

_WORDS_PER_CALL = 100
_WORDS_PER_COPY = 1 << 16
# Size limit of the word-to-ids cache, which is cleared when it exceeds this.
_KNOWN_BYTES = 32 << 20
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
_EMPTY_WORD_BATCH = pa.record_batch(
    dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
)
_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE_CODES = np.array(
    [
        int.from_bytes(chr(code).encode())
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ]
)
_MAY_END_WHITESPACE = np.isin(np.arange(256), _WHITESPACE_CODES & 0xFF)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def load_byte_bpe(spark: SparkSession, path: str) -> "ByteBpe":
    """Load a tokenizer JSON file from any file system that Spark can access. Executors do not need the file."""
    return ByteBpe(files.read_bytes(spark, path).decode())


class ByteBpe:
    """Caching encoder that produces the same ids as tokenizing whole texts without adding special tokens."""

    def __init__(self, definition: str):
        if not _preserves_word_boundaries(json.loads(definition)):
            raise ValueError(
                "expected a byte-level BPE tokenizer that neither normalises texts nor adds spaces"
            )
        self._definition = definition
        self._loaded: tuple[Tokenizer, np.ndarray] | None = None
        self._known = _EMPTY_WORD_BATCH

    def __getstate__(self) -> dict:
        return vars(self) | {"_loaded": None, "_known": _EMPTY_WORD_BATCH}

    def encode(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Invalid UTF-8 bytes are treated as replacement characters.

        Words are cached across calls, so a task can encode its texts in small batches with little overhead.
        """
        words = Words.of(
            (text.decode(errors="replace").encode() for text in texts), _word_start_mask
        )
        return _iter_text_ids(words, self._ids_of(words.distinct))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenizing only cache misses."""
        cache = self._known
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(cache) + np.arange(len(misses))
        # Arrow's pool would otherwise retain its hash table memory, which NumPy and the tokenizer cannot reuse.
        pa.default_memory_pool().release_unused()
        new_entries = {"word": misses, "ids": self._tokenised(misses)}
        cache = pa.record_batch(
            {
                name: pa.concat_arrays([cache[name], values])
                for name, values in new_entries.items()
            }
        )
        self._known = cache if cache.nbytes <= _KNOWN_BYTES else _EMPTY_WORD_BATCH
        return cache["ids"].take(cache_rows)

    def _tokenised(self, words: pa.Array) -> pa.Array:
        """Tokenize words and pack each word's ids into a binary value, which Arrow copies faster than a list."""
        tokenizer, token_lengths = self._load()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _EMPTY_BYTES
        )[0].as_py()
        starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        # The tokenizer is faster on contiguous text, so split only at word boundaries it would not detect itself.
        split_mask = ~np.append(
            _word_start_mask(np.frombuffer(joined, np.uint8)), False
        )[starts]
        split_mask[::_WORDS_PER_CALL] = True
        ids = array("I")
        for start, end in pairwise(starts[split_mask].tolist()):
            ids.extend(
                tokenizer.encode_batch_fast(
                    [joined[start:end].decode()], add_special_tokens=False
                )[0].ids
            )
        ids = np.asarray(ids)
        # Use the known byte length of each token to find where each word's ids start.
        offsets = (
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), starts)
            * ids.itemsize
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def _load(self) -> tuple[Tokenizer, np.ndarray]:
        if self._loaded is None:
            # Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            sizes = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            sizes |= {
                i: len(token.content.encode())
                for i, token in tokenizer.get_added_tokens_decoder().items()
            }
            self._loaded = tokenizer, np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
            )
        return self._loaded


def _iter_text_ids(words: Words, packed_ids: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's token ids from the distinct words' ``packed_ids``, copying several texts at a time."""
    batch_starts = np.flatnonzero(
        np.diff(words.bounds[:-1] // _WORDS_PER_COPY, prepend=-1)
    )
    for batch_start, batch_end in pairwise([*batch_starts, len(words.bounds) - 1]):
        bounds = words.bounds[batch_start : batch_end + 1]
        _, offsets, data = packed_ids.take(
            words.codes[bounds[0] : bounds[-1]]
        ).buffers()
        ids = np.frombuffer(data, np.uint32)
        starts = np.frombuffer(offsets, np.int64)[bounds - bounds[0]] // ids.itemsize
        yield from (ids[start:stop] for start, stop in pairwise(starts.tolist()))


def _preserves_word_boundaries(settings: dict) -> bool:
    config = settings["pre_tokenizer"] or {}
    is_supported = (
        config.get("type") == "ByteLevel"
        and config.get("use_regex", True)
        and not config["add_prefix_space"]
    )
    return (
        is_supported
        and settings["normalizer"] is None
        and all(map(_is_within_one_word, settings["added_tokens"]))
    )


def _is_within_one_word(token: dict) -> bool:
    word_starts = _word_start_mask(np.frombuffer(token["content"].encode(), np.uint8))
    return not (
        word_starts.any() or token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes where the tokenizer always splits: the start of whitespace, or a comma or period after a letter."""
    is_start = np.zeros(len(data), bool)
    previous, current = data[:-1], data[1:]
    positions = np.flatnonzero((current == SPACE) | (current == ord("\n")))
    is_start[positions + 1] = ~_whitespace_end_mask(data, positions)
    positions = np.flatnonzero((current == ord(",")) | (current == ord(".")))
    is_start[positions + 1] = _IS_LETTER[previous[positions]]
    return is_start


def _whitespace_end_mask(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag the positions at which a whitespace character ends.

    The last byte alone is ambiguous: letters such as U+00E0 and U+00E9 share it with whitespace characters.
    """
    is_end = _MAY_END_WHITESPACE[data[positions]]
    candidates = np.flatnonzero(is_end)
    tails = sum(
        data.take(positions[candidates] - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    is_end[candidates] = np.any(
        [np.isin(tails & mask, _WHITESPACE_CODES) for mask in (0xFF, 0xFFFF, 0xFFFFFF)],
        axis=0,
    )
    return is_end
