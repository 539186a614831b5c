"""A finite-state acceptor for the piece sequences that byte-pair encoding (BPE) can produce.

A sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023), so the only state needed is the previous piece. There
are too many transitions to enumerate, so they are computed lazily when a lattice requests them.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from faregate.llm.arrays import lengths_to_offsets

_CACHE_SLOTS = 2_097_143


class PairAcceptor:
    """Validates adjacent pieces using their merge histories and pre-merge boundary symbols."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], unknown_id: int
    ) -> None:
        self._size = len(scores)
        histories = [[(-np.inf, unknown_id, unknown_id)]] * self._size
        self.producible = {}
        for piece, piece_id in ids.items():
            if steps := _trace_merge_steps(piece, ids, scores):
                histories[piece_id] = steps
                self.producible[piece] = piece_id
        self._first_step = lengths_to_offsets([len(steps) for steps in histories])
        columns = zip(*(step for steps in histories for step in steps), strict=True)
        self._next_score, self._left_end, self._right_end = map(np.array, columns)

        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], scores[piece_id])
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        merges.append((self._size**2, -np.inf))
        self._merge_pairs, self._merge_scores = map(np.array, zip(*merges, strict=True))
        self._cache = None

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of whether each ``right`` piece can follow its ``left`` piece."""
        if self._cache is None:
            self._cache = np.full(_CACHE_SLOTS, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        entries = self._cache[pair_keys % _CACHE_SLOTS]
        if (cache_misses := np.flatnonzero(entries >> 1 != pair_keys)).size:
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            self._cache[new_keys % _CACHE_SLOTS] = new_entries = (
                new_keys << 1 | self._stay_apart(new_keys)
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge takes priority.

        The highest-scoring merge is applied first, with ties broken by leftmost position.
        """
        is_valid = np.ones(len(pair_keys), bool)
        rows = np.arange(len(pair_keys))
        left = self._first_step[pair_keys // self._size]
        right = self._first_step[pair_keys % self._size]
        while rows.size:
            boundary_keys = self._right_end[left] * self._size + self._left_end[right]
            merge_index = np.searchsorted(self._merge_pairs, boundary_keys)
            can_merge = self._merge_pairs[merge_index] == boundary_keys
            boundary_score = np.where(
                can_merge, self._merge_scores[merge_index], -np.inf
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[rows[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            rows = rows[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


def _trace_merge_steps(
    piece: str, ids: Mapping[str, int], scores: Sequence[float]
) -> list[tuple[float, int, int]]:
    """Return each merge's score and pre-merge boundary ids, or [] if the piece is unreachable."""
    symbols, steps = list(piece), []
    if any(symbol not in ids for symbol in symbols):
        raise ValueError(f"The piece {piece!r} has a character that is no piece.")
    while len(symbols) > 1:
        bigrams = (symbols[i] + symbols[i + 1] for i in range(len(symbols) - 1))
        candidates = [
            (scores[ids[bigram]], -i)
            for i, bigram in enumerate(bigrams)
            if bigram in ids
        ]
        if not candidates:
            return []
        score, neg_index = max(candidates)
        steps.append((score, ids[symbols[0]], ids[symbols[-1]]))
        symbols[-neg_index : 2 - neg_index] = [
            symbols[-neg_index] + symbols[1 - neg_index]
        ]
    return [*steps, (-np.inf, ids[piece], ids[piece])]
