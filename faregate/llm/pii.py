"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Detectors run on the raw text, and again after a cascade of transducers has normalised escapes,
homoglyphs, and spelled-out digits, "at" and "dot". Each transducer records its length-changing
edits so that spans in the normalised text can be mapped back to source offsets.
"""

import html
import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from faregate.llm.arrays import with_computed_columns
from faregate.llm.corpus import valid_utf8_text

PII_KINDS = ("email", "ip", "card", "phone")

# The words for 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words that repeat the following digit, as in "double five".
REPEAT_WORDS = {"double": 2, "triple": 3}
# Cyrillic letters, Greek letters and Unicode punctuation, mapped to their ASCII lookalikes.
CONFUSABLES = {
    "аеорсухѕіј": "aeopcyxsij",
    "АВЕКМНОРСТХЅІЈ": "ABEKMHOPCTXSIJ",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−。": "------.",
}
# Common top-level domains. A bare "at" or "point" counts as email obfuscation only before these.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co ai au br ca ch cn de es eu fr jp kr nl ru uk"
)


class Span(NamedTuple):
    """A PII match as code point offsets into the source text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii``: the ``kind, start, end, disguised`` spans in ``text``, sorted by start and kind.

    Plain spans are the leftmost non-overlapping matches of each kind that pass validation.
    Deobfuscation only adds spans. Spans of different kinds may overlap. Null and empty texts have
    no spans. Runtime is linear in text length. Rows are processed independently, and empty input
    produces empty output.
    """

    def detect_batch(texts: pa.Array) -> list[list]:
        return [[find_spans(text) if text else [] for text in _prefilter_texts(texts)]]

    schema = "pii array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    return with_computed_columns(docs, valid_utf8_text(), detect_batch, schema)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. Nulls are preserved.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        redacted = [text and _redact_text(text) for text in _prefilter_texts(texts)]
        return [pc.coalesce(pa.array(redacted, texts.type), texts)]

    return with_computed_columns(docs, valid_utf8_text(), redact_batch, "text string")


def find_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in ``text``."""
    spans = list(_detect_plain_spans(text))
    normalised, alignments = text, []
    for pattern, replace_fn in _TRANSDUCERS:
        normalised, edits = _transduce(normalised, pattern, replace_fn)
        alignments.append(edits)

    if normalised != text:
        plain_spans = set(spans)
        starts = {
            kind: [span.start for span in spans if span.kind == kind]
            for kind in PII_KINDS
        }
        for kind, start, end, _ in _detect_plain_spans(normalised):
            if kind == "email" and not normalised[end - 2 : end].isalpha():
                continue
            for edits in reversed(alignments):
                start = _get_source_span(start, edits)[0]
                end = _get_source_span(end - 1, edits)[1]
            # Don't extend a number that already matched in the raw text with adjacent digit words.
            contains_plain = bisect_left(starts[kind], start) < bisect_left(
                starts[kind], end
            )
            if Span(kind, start, end) not in plain_spans and (
                kind == "email" or not contains_plain
            ):
                spans.append(Span(kind, start, end, disguised=True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _detect_plain_spans(text: str) -> Iterator[Span]:
    """Yield unobfuscated PII spans, grouped by kind."""
    # Scan left from each "@" to avoid attempting an email match at every character.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


class _Edit(NamedTuple):
    """A span in a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


def _transduce(
    text: str, pattern: re.Pattern, replace_fn: Callable[[str], str]
) -> tuple[str, list[_Edit]]:
    """Replace every match, returning the new text and the edits that shift later offsets."""
    edits = []

    def replace_match(match: re.Match) -> str:
        replacement = replace_fn(match[0])
        if len(replacement) != len(match[0]):
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(_Edit(start, start + len(replacement), *match.span()))
        return replacement

    return pattern.sub(replace_match, text), edits


def _get_source_span(position: int, edits: list[_Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output back to its input span."""
    if num_preceding := bisect_right(edits, position, key=attrgetter("start")):
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _build_homoglyph_map() -> dict[int, str]:
    """Map homoglyphs, Unicode digits and compatibility forms to single ASCII characters."""
    table = {}
    for code_point in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(code_point), None)
        normalised = (
            unicodedata.normalize("NFKC", chr(code_point))
            if digit is None
            else str(digit)
        )
        if len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    for homoglyphs, ascii_chars in CONFUSABLES.items():
        table.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


def _bracketed_pattern(words: str) -> str:
    return rf" {{0,3}}[(\[{{<] ?(?:{words}) ?[)\]}}>] {{0,3}}"


def _spaced_pattern(words: str) -> str:
    return rf" {{1,3}}(?:{words}) {{1,3}}"


def _joined_pattern(words: str) -> str:
    return rf"_(?:{words})_|-(?:{words})-"


def _unescape(escape: str) -> str:
    return unquote(escape) if escape.startswith("%") else html.unescape(escape)


def _words_to_digits(words: str) -> str:
    digits, repeat_count = [], 1
    for word in re.split("[ -]", words.lower()):
        if word not in REPEAT_WORDS:
            digits.append(_WORD_TO_DIGIT.get(word, word) * repeat_count)
        repeat_count = REPEAT_WORDS.get(word, 1)
    return "".join(digits)


_HOMOGLYPHS = _build_homoglyph_map()
_WORD_TO_DIGIT = {
    word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words.split())
}
_WORD_TO_DIGIT["oh"] = "0"
_DIGIT_WORD = f"(?:{'|'.join(_WORD_TO_DIGIT)})"
_TLD = rf"(?:{TOP_LEVEL_DOMAINS.replace(' ', '|')})\b"
_REPEAT = f"(?:{'|'.join(REPEAT_WORDS)})[ -]"
_DIGIT_GROUP = f"(?:{_REPEAT})?{_DIGIT_WORD}"
# HTML character references, and percent-encoded "+", "." and "@".
_ESCAPE = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp|shy);|%(?:2[BbEe]|40)"
_NOT_LATIN = "[^\\x00-\\x7fÀ-ž]"
_DOT_WORD = "dot|punkt|punto"
_AT_WORD = "arroba|arobase"
_DOT = "|".join(
    [
        _bracketed_pattern(rf"{_DOT_WORD}|point|\."),
        _spaced_pattern(_DOT_WORD),
        _joined_pattern(_DOT_WORD),
        f"{_spaced_pattern('point')}(?=[0-9]|{_TLD})",
    ]
)
_AT = "|".join(
    [
        _bracketed_pattern(f"at|ät|{_AT_WORD}|@"),
        _spaced_pattern(f"{_AT_WORD}|@"),
        rf"{_spaced_pattern('at')}(?=(?:[\w.-]{{1,63}}+(?:{_DOT})){{1,8}}{_TLD})",
        rf"(?:{_joined_pattern('at')})(?=[\w.-]{{1,63}}?(?:{_DOT}){_TLD})",
    ]
)

_TRANSDUCERS = (
    (re.compile(_ESCAPE), _unescape),
    (re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda chars: ""),
    (re.compile(f"{_NOT_LATIN}+"), lambda chars: chars.translate(_HOMOGLYPHS)),
    (
        re.compile(rf"\b{_DIGIT_GROUP}(?:[ -]{_DIGIT_GROUP})*\b", re.IGNORECASE),
        _words_to_digits,
    ),
    (re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda word: "+"),
    (re.compile(_AT, re.IGNORECASE), lambda word: "@"),
    (re.compile(_DOT, re.IGNORECASE), lambda word: "."),
)
# Any text containing PII, plain or obfuscated, matches at least one of these alternatives.
_PREFILTER_PATTERN = (
    rf"[0-9@(\[{{<]|{_NOT_LATIN}"
    rf"|{_ESCAPE}|(?i: (?:{_DOT_WORD}|{_AT_WORD}|point) |{_joined_pattern(_DOT_WORD)}"
    rf"|{_REPEAT}{_DIGIT_WORD}|{_DIGIT_WORD}(?:[ ().-]+{_DIGIT_WORD}){{3}})"
)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that may contain PII, with None in place of the others."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist()
