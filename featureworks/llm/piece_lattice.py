"""Best-path and N-best search over the lattice of a word's subword segmentations.

A forward Viterbi pass computes the best path score at every position. A backward A* search uses that score as its
heuristic; because the heuristic is exact, complete paths are yielded in descending score order (Nagata,
"A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search Algorithm", 1994). Scores
are integers, so ties are exact. When only the best path per word is needed, the forward pass is vectorised across
words, one position at a time.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, count, groupby, islice
from typing import NamedTuple

import numpy as np
import pandas as pd

from featureworks.llm.batches import lengths_to_offsets

Ids = tuple[int, ...]
# A piece ending at a given position: (score of the best path ending with it, start position, ids).
PartialPath = tuple[int, int, Ids]

_INITIAL_PATHS: list[PartialPath] = [(0, 0, ())]
_NO_PIECE = ()
_NO_ID = -1
_CODE_POINT_BITS = 21
_VECTORIZED_BATCH_WORDS = 1 << 14
# Longer words are too rare to amortise the per-position overhead of vectorisation.
_MAX_VECTORIZED_WORD_LENGTH = 128


class BestPaths(NamedTuple):
    """Each word's best score, margin over the second-best path, and number of entries in the flattened ``ids``."""

    scores: np.ndarray
    margins: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class PieceLattice:
    """Segmentation lattice. ``pieces`` maps text to (id, score); ``fallback`` encodes out-of-vocabulary characters."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, int]],
        fallback: Callable[[str], Ids],
        fallback_score: int,
    ):
        suffixes = {
            piece[start:]: None for piece in pieces for start in range(1, len(piece))
        }
        self._entries = suffixes | {
            piece: (score, (piece_id,)) for piece, (piece_id, score) in pieces.items()
        }
        self._spell = fallback
        self._spelling_score = fallback_score
        # Index the same suffixes in a reversed trie. Node 0 is the root and also marks a missing transition.
        nodes = {suffix: node for node, suffix in enumerate(["", *self._entries])}
        self._steps = pd.Index(
            [
                nodes[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
                for suffix in self._entries
            ]
        )
        ids, scores = zip(
            *(pieces.get(suffix, (_NO_ID, -math.inf)) for suffix in nodes)
        )
        self._node_ids = np.array(ids, np.int32)
        self._node_scores = np.array(scores)

    def best_of_each(self, words: Iterable[str]) -> BestPaths:
        """Return the best path for each word. Fastest when the words are sorted by length."""
        results = [self._best_side_by_side([])]
        for is_long, group in groupby(
            words, lambda word: len(word) > _MAX_VECTORIZED_WORD_LENGTH
        ):
            while batch := list(islice(group, _VECTORIZED_BATCH_WORDS)):
                results += (
                    map(self._best_alone, batch)
                    if is_long
                    else [self._best_side_by_side(batch)]
                )
        return BestPaths(*map(np.concatenate, zip(*results)))

    def best_paths(self, words: Sequence[str]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every path through the word sequence as (score, ids per word), best first."""
        lattice = [_INITIAL_PATHS]
        for word in words:
            self._go_forward(lattice, word, origin=len(lattice) - 1)
        word_indices = [i for i, word in enumerate(words) for _ in word]
        # Break ties in favour of the path closest to the start, so that they never widen the search.
        frontier = [(-lattice[-1][-1][0], len(word_indices), 0, None)]
        counter = count(1)
        while frontier:
            neg_score, position, _, path = heapq.heappop(frontier)
            if position:
                suffix_score = -neg_score - lattice[position][-1][0]
                for score, start, ids in lattice[position]:
                    heapq.heappush(
                        frontier,
                        (
                            -score - suffix_score,
                            start,
                            next(counter),
                            (start, ids, path),
                        ),
                    )
                continue
            ids_by_word = [[] for _ in words]
            while path:
                start, ids, path = path
                ids_by_word[word_indices[start]] += ids
            yield -neg_score, ids_by_word

    def _best_alone(self, word: str) -> BestPaths:
        paths = self.best_paths([word])
        (score, (ids,)), (second_best, _) = next(paths), next(paths, (-math.inf, None))
        return BestPaths(
            np.array([score]),
            np.array([score - second_best]),
            np.array([len(ids)]),
            np.array(ids, np.int32),
        )

    def _best_side_by_side(self, words: list[str]) -> BestPaths:
        """Run vectorised Viterbi over the concatenated words, each preceded by a separator that is its origin."""
        code_points = np.frombuffer(
            "\0".join(["", *words]).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        offsets = lengths_to_offsets([len(word) + 1 for word in words])
        origins, ends = offsets[:-1], offsets[1:] - 1
        best, second_best, spans, last_ids = self._go_forward_side_by_side(
            code_points, origins, ends - origins
        )

        on_path = np.zeros(len(code_points), bool)
        positions = ends
        while len(positions := positions[spans[positions] > 0]):
            on_path[positions] = True
            positions = positions - spans[positions]
        margins = np.minimum.reduceat(
            np.where(on_path, best - second_best, np.inf), origins
        )

        id_counts = on_path.astype(np.int64)
        needs_fallback = on_path & (last_ids == _NO_ID)
        fallback_ids = [
            self._spell(chr(code_point))
            for code_point in code_points[needs_fallback].tolist()
        ]
        id_counts[needs_fallback] = [len(char_ids) for char_ids in fallback_ids]
        ids = np.repeat(last_ids, id_counts)
        ids[ids == _NO_ID] = list(chain.from_iterable(fallback_ids))
        return BestPaths(
            best[ends].astype(np.int64),
            margins,
            np.add.reduceat(id_counts, origins),
            ids,
        )

    def _go_forward_side_by_side(
        self, code_points: np.ndarray, origins: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each position's best and second-best incoming scores, and the span and id of its best last piece."""
        best, second_best = np.full((2, len(code_points)), -np.inf)
        spans, last_ids = np.zeros((2, len(code_points)), np.int32)
        best[origins] = 0
        for position in range(1, lengths.max(initial=0) + 1):
            ends = origins[lengths >= position] + position
            nodes, span = np.zeros_like(ends), 1
            while len(ends) and span <= position:
                nodes = (
                    self._steps.get_indexer(
                        nodes << _CODE_POINT_BITS | code_points[ends - span + 1]
                    )
                    + 1
                )
                scores = self._node_scores[nodes]
                if span == 1:
                    scores[np.isinf(scores)] = self._spelling_score
                current = best[ends]
                candidate = best[ends - span] + scores
                second_best[ends] = np.maximum(
                    second_best[ends], np.minimum(current, candidate)
                )
                improved = np.flatnonzero(candidate > current)
                to_update = ends[improved]
                best[to_update], spans[to_update], last_ids[to_update] = (
                    candidate[improved],
                    span,
                    self._node_ids[nodes[improved]],
                )
                active = np.flatnonzero(nodes)
                ends = ends[active]
                nodes = nodes[active]
                span = span + 1
        return best, second_best, spans, last_ids

    def _go_forward(
        self, lattice: list[list[PartialPath]], word: str, origin: int
    ) -> None:
        """Append the pieces ending at each remaining position of a word that starts at ``origin``, sorted best last."""
        lookup = self._entries.get
        for end in range(len(lattice) - origin, len(word) + 1):
            candidates, start = [], end - 1
            entry = lookup(word[start]) or (
                self._spelling_score,
                self._spell(word[start]),
            )
            while entry != _NO_PIECE:
                if entry:
                    candidates.append(
                        (
                            lattice[origin + start][-1][0] + entry[0],
                            origin + start,
                            entry[1],
                        )
                    )
                start -= 1
                entry = lookup(word[start:end], _NO_PIECE) if start >= 0 else _NO_PIECE
            candidates.sort()
            lattice.append(candidates)
