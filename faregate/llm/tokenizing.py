"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model compiles to a cascade of a normaliser, which rewrites the text, and a lexicon. The lexicon
is a trie of pieces that loops back to its root, with a fallback arc for each out-of-vocabulary
character. Composing a text with both produces a lattice, and the encoding is its shortest path in
the tropical (min-plus) semiring.

In a unigram model, a piece's weight is its negated score. BPE scores are merge ranks rather than
costs, so every piece has weight 1 and the lattice is also composed with the ``piece_pairs``
acceptor, which makes the path match the result of applying the merges exactly.

User-defined pieces, such as chat markers, are not normalised. A unigram model favours them through
their weights. A BPE model splits out their leftmost-longest matches before applying any merges.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_lists,
    lengths_to_segment_ids,
    concat_ranges,
    flatten_text_bytes,
    with_computed_columns,
)
from faregate.llm.corpus import valid_utf8_text
from faregate.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from faregate.llm.piece_pairs import PairAcceptor

_CHUNK_BYTES = 3 << 20
_LATTICE_BYTES = 1 << 18
# Unigram score for each byte of a user-defined piece after the first.
_USER_DEFINED_PIECE_BONUS = 0.1
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is false if decoding does not reproduce the text, e.g. with a literal U+2581.
    Null and empty texts produce no tokens. Ties between shortest paths go to the longer last
    piece. Rows are encoded independently, and empty input produces empty output.
    """
    transducer = PieceTransducer(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = transducer.encode(texts)
        is_lossless = pc.equal(transducer.decode(ids), texts.fill_null(""))
        return [ids, ids.value_lengths().cast(pa.int64()), is_lossless]

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_computed_columns(
        docs, valid_utf8_text(), encode_batch, schema, _CHUNK_BYTES
    )


def decode_documents(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null and empty lists decode to an empty string. Control pieces are skipped, null and
    out-of-vocabulary ids are treated as unknown, and each invalid UTF-8 byte becomes U+FFFD.
    """
    transducer = PieceTransducer(model)
    ids = F.coalesce(F.col("token_ids").cast("array<bigint>"), F.array())
    return with_computed_columns(
        df, ids, lambda batch: [transducer.decode(batch)], "text string"
    )


class PieceTransducer:
    """A SentencePiece model compiled to lookup tables for vectorised search over many lattices."""

    def __init__(self, model: PieceModel) -> None:
        vocab = list(zip(model.pieces, model.kinds, strict=True))
        normal_ids = {
            piece: piece_id
            for piece_id, (piece, kind) in enumerate(vocab)
            if kind == NORMAL
        }
        self._normaliser = model.normaliser
        self._unknown = model.kinds.index(UNKNOWN)
        byte_pieces = sorted(
            (piece, n) for n, (piece, kind) in enumerate(vocab) if kind == BYTE
        )
        self._byte_ids = np.array([piece_id for _, piece_id in byte_pieces], np.int32)

        user_defined_ids = {
            piece: n for n, (piece, kind) in enumerate(vocab) if kind == USER_DEFINED
        }
        if model.is_bpe:
            contains_user_defined = self._normaliser.protected_pattern.search
            mergeable_ids = {
                piece: n
                for piece, n in normal_ids.items()
                if not contains_user_defined(piece.encode())
            }
            self._pairs = PairAcceptor(mergeable_ids, model.scores, self._unknown)
            self._weights = np.ones(len(vocab))
        else:
            self._pairs = None
            self._weights = -np.array(model.scores)
            for piece, piece_id in user_defined_ids.items():
                self._weights[piece_id] = -_USER_DEFINED_PIECE_BONUS * (
                    len(piece.encode()) - 1
                )
        self._weights[self._unknown] = (
            self._weights[list(normal_ids.values())].max(initial=0) + 10
        )
        self._compile_lexicon(
            (self._pairs.producible if self._pairs else normal_ids) | user_defined_ids
        )

        surfaces = [
            _piece_to_bytes(piece, kind, model.unknown_text) for piece, kind in vocab
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([kind == CONTROL for kind in model.kinds])
        self._starts_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in model.pieces]
        )

    def _compile_lexicon(self, piece_to_id: dict[str, int]) -> None:
        """Build a trie over nibbles, where state 0 is the dead state and state 1 is the root."""
        arcs, final_states = {}, {}
        self._is_joint = np.zeros((256, 256), bool)
        self._is_joint[:, 0x80:0xC0] = True
        for piece, piece_id in piece_to_id.items():
            state, data = 1, piece.encode()
            for nibble in (nibble for byte in data for nibble in divmod(byte, 16)):
                state = arcs.setdefault(state * 16 + nibble, len(arcs) + 2)
            final_states[state] = piece_id
            self._is_joint[list(data[:-1]), list(data[1:])] = True
        self._trie = np.zeros((len(arcs) + 2) * 16, np.int32)
        self._trie[list(arcs)] = list(arcs.values())
        self._emits = np.full(len(arcs) + 2, -1, np.int32)
        self._emits[list(final_states)] = list(final_states.values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        A pair of adjacent bytes that occurs in no piece always marks a token boundary. Texts are
        split at these boundaries, and each distinct segment is encoded only once.
        """
        data, text_offsets = flatten_text_bytes(self._normaliser.apply(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_joint.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        if self._pairs and self._normaliser.protected:
            is_boundary[self._defined_edges(data, text_offsets)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()

        distinct_data, offsets = flatten_text_bytes(segments.dictionary)
        batch_bounds = np.searchsorted(
            offsets, [*range(0, offsets[-1], _LATTICE_BYTES), offsets[-1]]
        )
        encoded_batches = [
            self._encode_segments(
                distinct_data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            )
            for a, b in pairwise(np.unique(batch_bounds))
        ]
        empty = pa.array([], pa.list_(pa.int32()))
        ids, counts = flatten_lists(
            pa.concat_arrays([empty, *encoded_batches]).take(segments.indices)
        )
        token_offsets = lengths_to_offsets(counts)[
            np.searchsorted(boundaries, text_offsets)
        ]

        # Without byte fallback, consecutive unknown characters collapse into a single token.
        unknown_idx = np.flatnonzero(ids == self._unknown)
        duplicate_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], token_offsets
        )
        token_offsets -= np.searchsorted(duplicate_idx, token_offsets)
        return pa.ListArray.from_arrays(token_offsets, np.delete(ids, duplicate_idx))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, converting space markers back to spaces."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        token_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        token_offsets -= np.searchsorted(
            np.flatnonzero(self._is_silent[ids]), token_offsets
        )
        ids = ids[~self._is_silent[ids]]

        data, byte_offsets = flatten_text_bytes(self._surfaces.take(ids))
        starts = byte_offsets[token_offsets[:-1]]
        stops = byte_offsets[token_offsets[1:]]
        if self._normaliser.adds_prefix or self._normaliser.squeezes_spaces:
            starts[stops > starts] += self._starts_word[
                ids[token_offsets[:-1][stops > starts]]
            ]
        spans = zip(starts.tolist(), stops.tolist(), strict=True)
        return pa.array(
            [_decode_utf8(data[a:b].tobytes()) for a, b in spans], pa.string()
        )

    def _defined_edges(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return the start and end byte offsets of the user-defined pieces in each text."""
        find_matches = self._normaliser.protected_pattern.finditer
        content = data.tobytes()
        matches = (
            match
            for a, b in pairwise(offsets.tolist())
            for match in find_matches(content, a, b)
        )
        return [boundary for match in matches for boundary in match.span()]

    def _encode_segments(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        starts, stops, pieces = self._shortest_paths(
            offsets, *self._compose(data, offsets)
        )
        is_unknown = pieces == self._unknown
        if self._byte_ids.size:
            token_counts = np.where(is_unknown, stops - starts, 1)
            starts = concat_ranges(starts, token_counts)
            arc_idx = lengths_to_segment_ids(token_counts)
            pieces = np.where(
                is_unknown[arc_idx], self._byte_ids[data[starts]], pieces[arc_idx]
            )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), pieces)

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Build the lattice for the segments, returning each arc's start, stop and piece id."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        fallback_stops = np.zeros(len(data), np.int32)
        fallback_stops[char_offsets[:-1]] = char_offsets[1:]

        arcs = []
        starts = stops = char_offsets[:-1]
        state = np.ones(len(starts), np.int32)
        while starts.size:
            byte, stops = data[stops], stops + 1
            state = self._trie.take(
                self._trie.take(state * 16 + (byte >> 4)) * 16 + (byte & 15)
            )
            pieces = self._emits.take(state)
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matched], stops[matched], pieces[matched]))
            active = np.flatnonzero((state > 0) & ~is_boundary[stops])
            starts = starts[active]
            stops = stops[active]
            state = state[active]

        for starts, stops, _ in arcs[:4]:
            fallback_stops[starts[fallback_stops[starts] == stops]] = 0
        unknown_starts = np.flatnonzero(fallback_stops).astype(np.int32)
        unknown_ids = np.full(len(unknown_starts), self._unknown, np.int32)
        arcs.insert(0, (unknown_starts, fallback_stops[unknown_starts], unknown_ids))
        return [np.concatenate(column) for column in zip(*arcs, strict=True)]

    def _shortest_paths(
        self,
        offsets: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the arcs on the shortest path through each segment, in text order.

        Arcs are relaxed in order of their end offset within the segment, for all segments at once.
        """
        depth_at = np.append(0, concat_ranges(1, np.diff(offsets)))
        depths = depth_at.astype(np.min_scalar_type(depth_at.max()))[stops]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        stops = stops[order]
        pieces = pieces[order]
        # Every segment starts in state 0, since its start offset is also the previous one's end.
        state_at = np.arange(len(depth_at), dtype=np.int32)
        state_at[offsets] = 0
        sources = state_at[starts]
        weights = self._weights[pieces]

        distance = np.append(0, np.full(offsets[-1], np.inf))
        backpointers = np.zeros(len(depth_at), np.int64)
        last_piece = np.full(len(depth_at), self._unknown, np.int32)
        for first, end in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depths))).tolist()
        ):
            arcs = np.arange(first, end)
            if self._pairs:
                # Each prefix has a unique encoding, so only one acceptor state is active per position.
                arcs = arcs[
                    self._pairs.accepts(
                        last_piece[sources[first:end]], pieces[first:end]
                    )
                ]
            targets = stops[arcs]
            costs = distance[sources[arcs]] + weights[arcs]
            np.minimum.at(distance, targets, costs)
            np.maximum.at(backpointers, targets, arcs * (costs == distance[targets]))
            last_piece[targets] = pieces[backpointers[targets]]

        on_path = np.zeros(len(depth_at), bool)
        positions = offsets[1:]
        while positions.size:
            on_path[positions] = True
            positions = sources[backpointers[positions]]
            positions = positions[positions > 0]
        path = backpointers[on_path]
        return starts[path], stops[path], pieces[path]


def _piece_to_bytes(piece: str, kind: int, unknown_text: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        unknown_text if kind == UNKNOWN else piece.replace(SPACE_MARK, " ")
    ).encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
