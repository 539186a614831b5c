"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton that accepts the substrings of its training text. A document
is greedily parsed into the longest phrases an automaton accepts. The phrase count times the log of
the training text's length estimates the cross-entropy, and the prediction is the language with the
lowest estimate.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.arrays import (
    concat_ranges,
    sum_segments,
    flatten_text_bytes,
    with_computed_columns,
)
from faregate.llm.corpus import valid_utf8_text
from faregate.operators.skew import repartition_for_compute
from faregate.session import unique_column_name

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
PASSAGE_CHARS = 256
MAX_LANGUAGES = 256
# Texts are split into lanes of this many bytes for vectorised parsing. A lane boundary also ends a
# phrase, at the same position for every language.
LANE_BYTES = 512

_CHUNK_BYTES = 6 << 20
_SPACE = ord(" ")
# Reserved transition table symbols, which precede the symbols for the language's own bytes.
_PADDING, _UNSEEN, _FIRST_SEEN = range(3)


@dataclass(frozen=True)
class Automaton:
    """One language's suffix automaton: its transitions and its training text's length in bytes."""

    lang: str
    length: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases per column of bytes. Each padding byte counts as one."""
        symbols, table = self._parsing_table()
        width, flat_table = table.shape[1], table.ravel()
        state = np.zeros(lanes.shape[1], np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int16)
        for row in lanes:
            state = flat_table.take(symbols.take(row) + state)
            phrase_counts += state < width * width
        return phrase_counts.astype(np.int64)

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-symbol lookup and a table of next-row offsets by row and symbol.

        A missing transition ends the match, and the symbol starts a new phrase. The first rows, one
        per symbol, represent the start of a phrase, so visiting one increments the phrase count.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels))
        width = _FIRST_SEEN + len(alphabet)
        symbols = np.full(256, _UNSEEN, np.int32)
        symbols[0], symbols[alphabet] = _PADDING, np.arange(_FIRST_SEEN, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + self.states, 1)
        )
        table[width + self.sources, symbols[self.labels]] = (
            width + self.targets
        ) * width
        table[_FIRST_SEEN:width] = table[table[width, _FIRST_SEEN:] // width]
        return symbols, table

    @property
    def states(self) -> int:
        return int(self.targets.max()) + 1


def train_language_models(docs: DataFrame, max_passages: int = 512) -> list[Automaton]:
    """Build one automaton per ``lang``, in parallel, from a bounded sample of its ``text``.

    Up to ``max_passages`` passages of 256 characters are sampled per language, by hash, from all
    parts of all texts. The sample is independent of ids, row order and duplicate rows. Rows with a
    null language or no letters are ignored. Raises ``ValueError`` for more than 256 languages.
    """
    passages = F.regexp_extract_all(
        valid_utf8_text(), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passage_hash = F.xxhash64("passage")
    sample = (
        docs.filter(F.col("lang").isNotNull())
        .select(
            F.col("lang").cast("string").alias("lang"),
            F.explode(passages).alias("passage"),
        )
        .filter(F.col("passage").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(passage_hash, F.lit(max_passages)).alias("slot"))
        .agg(F.min_by("passage", passage_hash).alias("passage"))
    )
    schema = "lang string, length bigint, sources binary, labels binary, targets binary"
    models = (
        repartition_for_compute(sample, "lang")
        .groupBy("lang")
        .applyInArrow(_build_automaton, schema)
    )
    rows = models.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    return [
        Automaton(
            lang, length, *(np.frombuffer(column, np.int32) for column in transitions)
        )
        for lang, length, *transitions in rows
    ]


def identify_language(docs: DataFrame, automata: Sequence[Automaton]) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

    The score is the predicted language's softmax probability over the normalised phrase counts. It
    falls towards 0 as the mean phrase length drops from two bytes to one, as in an unknown script.
    Ties go to the first automaton. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if ``automata`` is empty. Rows are scored independently, and empty input
    produces empty output.
    """
    predict = partial(_predict_languages, automata)
    schema = "lang_pred string, score double"
    return with_computed_columns(docs, valid_utf8_text(), predict, schema, _CHUNK_BYTES)


def filter_by_language(
    docs: DataFrame,
    automata: Sequence[Automaton],
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    Rows are not modified. All trained languages are allowed by default. ``und`` is always dropped.
    """
    if not automata:
        logger.warning("No language was learned, so every document is rejected")
    allowed_langs = [a.lang for a in automata] if languages is None else list(languages)

    def compute_keep_mask(texts: pa.Array) -> list[np.ndarray]:
        predictions, scores = _predict_languages(automata, texts)
        return [
            np.isin(predictions, allowed_langs)
            & (predictions != UNDETERMINED)
            & (scores >= min_score)
        ]

    flag_col = unique_column_name(docs, "_accepted")
    flagged = with_computed_columns(
        docs, valid_utf8_text(), compute_keep_mask, f"{flag_col} boolean", _CHUNK_BYTES
    )
    return flagged.filter(flag_col).drop(flag_col)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes of texts and their lengths, with one space around each word.

    Digits and ASCII punctuation carry little language signal and are treated as spaces.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    num_dropped = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_mask], np.diff(
        offsets - num_dropped
    )


def build_suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton of ``data`` and return each state's transitions."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in data:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def _build_automaton(sample: pa.Table) -> pa.Table:
    data, _ = _normalize_texts(sample.sort_by("slot")["passage"].combine_chunks())
    states = build_suffix_automaton(data.tobytes())
    transitions = [
        (state, *edge)
        for state, outgoing in enumerate(states)
        for edge in outgoing.items()
    ]
    columns = [[column.tobytes()] for column in np.array(transitions, np.int32).T]
    column_names = ["lang", "length", "sources", "labels", "targets"]
    return pa.table([sample["lang"][:1], [len(data)], *columns], column_names)


def _predict_languages(
    automata: Sequence[Automaton], texts: pa.Array
) -> list[np.ndarray]:
    if not automata:
        return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
    data, lengths = _normalize_texts(texts)
    lane_counts = -(-lengths // LANE_BYTES)
    bytes_left = np.repeat(lengths, lane_counts) - LANE_BYTES * concat_ranges(
        0, lane_counts
    )
    padded = np.zeros((len(bytes_left), LANE_BYTES), np.uint8)
    padded[np.arange(LANE_BYTES) < bytes_left[:, None]] = data
    lanes = np.ascontiguousarray(padded.T)
    padding = lane_counts * LANE_BYTES - lengths
    phrase_counts = np.stack(
        [sum_segments(a.count_phrases(lanes), lane_counts) - padding for a in automata]
    )

    # A longer training text yields longer matches, so each of its phrases costs more.
    costs = np.log([automaton.length for automaton in automata])
    normalised = phrase_counts * (costs / costs.mean())[:, None]
    best_idx = normalised.argmin(axis=0)
    probability = 1 / np.exp(normalised.min(axis=0) - normalised).sum(axis=0)
    phrase_length_factor = np.clip(
        lengths / phrase_counts[best_idx, np.arange(len(texts))] - 1, 0, 1
    )

    predictions = np.array([automaton.lang for automaton in automata])[best_idx]
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))
    return [
        np.where(has_letter, predictions, UNDETERMINED),
        has_letter * probability * phrase_length_factor,
    ]
