"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faregate.llm.corpus import read_corpus
from faregate.llm.pii import PII_KINDS, find_pii, find_spans, redact_pii
from faregate.llm.queries import personal_data
from tests.llm.building import collect_sorted_by_id, make_documents_df

OBFUSCATED_PII_CASES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)example.org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo  AT  example  DOT  nl"),
    ("email", "jo arroba ejemplo punto es"),
    ("email", "jо@еxample.org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jo\u200b@\u200bexample.org"),
    ("email", "&#106;o&#64;example&#x2E;or&#103;"),
    ("email", "jo&commat;example&period;org"),
    ("email", "jo%40example.org"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo-AT-my-mail-DOT-example-DOT-com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "four" + " triple one" * 5),
    ("card", "vier" + " eins" * 15),
    ("card", "٤" + "١" * 15),
    ("phone", "%2B1&nbsp;202&nbsp;555&nbsp;0143"),
    ("phone", "plus one two oh two double five five oh one four three"),
    ("phone", "plus one (202) five five five-0143"),
    ("phone", "plus one two oh two five five five oh one four three"),
    ("phone", "+1 2\u200b02 555 zеro one four three"),
]
NON_PII_TEXTS = [
    "We met at noon, at the one dot on the map.",
    "Look at this point in time: one, two, three.",
    "Version 1.2.3 costs 5 @ 3.50 each; see 300.1.1.1 or 4111 1111 1111 1112.",
    "See work-at-home.com, made_at_noon.io or the polka-dot-dress: 30%40 off, a double one.",
    "Tom&nbsp;&#38;&nbsp;Jo &#0; &#1; &#xD800; &#9999999; met at 5.",
    "Обычный русский текст без адреса.",
]


def find_reference_spans(text):
    def extract_digits(match):
        return [int(c) for c in match if c.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(int(c) for i, n in enumerate(digits[::-1]) for c in str(n << i % 2))
            % 10
            == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: max(map(int, m.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(extract_digits(m)) <= 15,
    }
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        (PII_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_regexes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in read_corpus(spark, folder).select("doc_id", "text").collect():
        spans = find_reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    actual = map(tuple, personal_data(spark, folder).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


TEXT_FRAGMENTS = [
    *"a@._-+ (1é",
    "a@b.c",
    "0",
    "255",
    "256",
    "1.2",
    "4111 1111 ",
    " dot ",
    "one",
    "\u200b",
]
TEXT_FRAGMENTS += ["%40", "&#46;", "&#1;", "_at_", "_dot_", "com", "double "]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_reference_spans(text)


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefixes = "", "😀 two\u200b "
    texts = [
        f"{prefix}write {value} today"
        for _, value in OBFUSCATED_PII_CASES
        for prefix in prefixes
    ]
    rows = collect_sorted_by_id(
        find_pii(make_documents_df(spark, texts)), "text", "pii"
    )
    matches = [[(s.kind, text[s.start : s.end]) for s in spans] for text, spans in rows]
    assert matches[::2] == matches[1::2] == [[case] for case in OBFUSCATED_PII_CASES]


def test_redacts_all_spans_and_preserves_other_text(spark):
    clean_texts = [*NON_PII_TEXTS, "", None]
    pii_texts = [
        f"un {value}, fin" for value in ("4111111111111111", "jo dot doe@example.org")
    ]
    pii_texts += [f"<{value}>" for _, value in OBFUSCATED_PII_CASES]
    assert collect_sorted_by_id(
        redact_pii(make_documents_df(spark, clean_texts + pii_texts)), "text"
    ) == [
        *clean_texts,
        "un [CARD], fin",
        "un [EMAIL], fin",
        *(f"<[{kind.upper()}]>" for kind, _ in OBFUSCATED_PII_CASES),
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "@a.b ",
        "+1 ",
        "one ",
        " at a dot",
        "[ ",
        "_at",
        "&#64;",
        "double ",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 200_000)
    assert time.process_time() - start < 10
