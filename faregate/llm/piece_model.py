"""SentencePiece model parsing and text normalisation."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from faregate.sources import files

SPACE_MARK = "▁"
# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Bit masks for a unit of the normaliser's double-array trie.
_ENDS_RULE, _FAR_OFFSET, _LABEL, _VALUE = 0x100, 0x200, 0x800000FF, 0x7FFFFFFF


@dataclass(frozen=True)
class Normaliser:
    """A deterministic transducer that normalises raw text before tokenisation."""

    # Double-array trie mapping byte strings to offsets in ``replacements``. May be empty.
    rules: tuple[int, ...]
    replacements: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    # User-defined pieces, which are exempt from the normalisation rules.
    protected: tuple[bytes, ...]

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts, converting nulls to empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self.rules:
            rewritten = [self._rewrite(text.encode()) for text in texts.to_pylist()]
            texts = pa.array(rewritten, pa.string())
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), " {2,}", " ")
        if self.adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        escaped = pc.replace_substring(texts, " ", SPACE_MARK)
        return pc.utf8_rtrim(escaped, SPACE_MARK) if self.squeezes_spaces else escaped

    @cached_property
    def protected_pattern(self) -> re.Pattern[bytes]:
        """Regex matching the longest user-defined piece. Never matches if there are none."""
        longest_first = sorted(self.protected, key=len, reverse=True)
        return re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def _rewrite(self, data: bytes) -> str:
        """Apply the longest matching rule at each position, copying unmatched bytes unchanged."""
        byte_values = np.frombuffer(data + b"\0", np.uint8)
        output, cursor = bytearray(), 0
        for start in np.flatnonzero(
            self._openings[byte_values[:-1], byte_values[1:]]
        ).tolist():
            if start >= cursor:
                output += data[cursor:start]
                replacement, cursor = self._longest_rule(data, start)
                output += replacement
        return (output + data[cursor:]).decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset for the longest match at ``start``."""
        if match := self.protected_pattern.match(data, start):
            return match[0], match.end()
        node = 0
        replacement = data[start : start + 1]
        end = start + 1
        for position in range(start, len(data)):
            if (node := self._step(node, data[position])) is None:
                break
            if self.rules[node] & _ENDS_RULE:
                offset = self.rules[self._children(node)] & _VALUE
                replacement = self.replacements[
                    offset : self.replacements.index(0, offset)
                ]
                end = position + 1
        return replacement, end

    @cached_property
    def _openings(self) -> np.ndarray:
        """Mask of byte pairs that can start a match, which lets most text be copied in bulk."""
        prefix_mask = np.zeros((256, 256), bool)
        for first in range(256):
            if (node := self._step(0, first)) is not None:
                prefix_mask[first] = [
                    self._step(node, second) is not None for second in range(256)
                ]
                prefix_mask[first] |= bool(self.rules[node] & _ENDS_RULE)
        prefix_mask[[piece[0] for piece in self.protected]] = True
        return prefix_mask

    def _step(self, node: int, byte: int) -> int | None:
        child = self._children(node) ^ byte
        return child if self.rules[child] & _LABEL == byte else None

    def _children(self, node: int) -> int:
        unit = self.rules[node]
        return node ^ ((unit >> 10) << (8 if unit & _FAR_OFFSET else 0))


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by piece id, with its tokenisation settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    unknown_text: str
    normaliser: Normaliser


def read_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a SentencePiece model from any file system supported by Spark."""
    model_df = spark.read.format("binaryFile").load(files.escape_glob_paths([path]))
    return parse_piece_model(bytes(model_df.select("content").first()[0]))


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting unsupported features that would change the encoding."""
    model = _parse_protobuf_fields(content)
    entries = [_parse_singular_fields(entry) for entry in model[1]]
    trainer, normaliser, denormaliser = (
        _parse_singular_fields(b"".join(model[n])) for n in (2, 3, 5)
    )
    kinds = [entry.get(3, NORMAL) for entry in entries]
    protected = tuple(entry[1] for entry in entries if entry.get(3) == USER_DEFINED)
    feature_checks = {
        "word or character models": trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE),
        "unused pieces in a BPE model": trainer.get(3) == BPE and UNUSED in kinds,
        "unescaped spaces in user-defined pieces": any(
            b" " in piece for piece in protected
        ),
        "spaces that are suffixes or unescaped": trainer.get(24, 0)
        or not normaliser.get(5, 1),
        "denormalisation rules": denormaliser.get(2),
    }
    if unsupported := [feature for feature, used in feature_checks.items() if used]:
        raise ValueError(f"Not supported: {', '.join(unsupported)}.")

    character_map = normaliser.get(2, b"")
    trie_end = 4 + int.from_bytes(character_map[:4], "little")
    return PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[entry.get(2, 0.0) for entry in entries],
        kinds=kinds,
        is_bpe=trainer.get(3) == BPE,
        unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        normaliser=Normaliser(
            rules=tuple(
                unit for (unit,) in struct.iter_unpack("<I", character_map[4:trie_end])
            ),
            replacements=character_map[trie_end:],
            adds_prefix=bool(normaliser.get(3, 1)),
            squeezes_spaces=bool(normaliser.get(4, 1)),
            protected=protected,
        ),
    )


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of int, float or bytes values, keyed by field number."""
    fields, position = defaultdict(list), 0

    def read_bytes(count: int) -> bytes:
        nonlocal position
        position += count
        if position > len(message):
            raise ValueError("This is not a SentencePiece model.")
        return message[position - count : position]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    readers = {
        0: read_varint,
        2: lambda: read_bytes(read_varint()),
        5: lambda: struct.unpack("<f", read_bytes(4))[0],
    }
    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("This is not a SentencePiece model.")
        fields[field_number].append(readers[wire_type]())
    return fields
