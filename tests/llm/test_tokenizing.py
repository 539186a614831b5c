import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from faregate.llm.corpus import read_corpus
from faregate.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    parse_piece_model,
)
from faregate.llm.queries import (
    PIECE_MODEL,
    sentencepiece_tokens,
    read_default_piece_model,
)
from faregate.llm.tokenizing import PieceTransducer, decode_documents
from tests.llm.building import collect_sorted_by_id, make_df


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def transducer(content):
    return PieceTransducer(parse_piece_model(content))


def build_serialized_model(pieces, algorithm=UNIGRAM):
    """Serialize ``(text, score, kind)`` pieces as a SentencePiece model protobuf.

    Pieces must be short because each length is encoded in a single byte.
    """
    content = bytes([18, 2, 24, algorithm])
    for text, score, kind in [("<unk>", 0, UNKNOWN), *pieces]:
        text_bytes = text.encode()
        entry = bytes(
            [10, len(text_bytes), *text_bytes, 21, *struct.pack("<f", score), 24, kind]
        )
        content += bytes([10, len(entry)]) + entry
    return content


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_token_ids_match_sentencepiece(spark, request, library, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in (
        read_corpus(spark, folder).select("doc_id", "text").fillna("").collect()
    ):
        token_ids = library.encode(text)
        expected.append((doc_id, len(token_ids), token_ids, "▁" not in text))
    actual = map(tuple, sentencepiece_tokens(spark, folder).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\r▁=-.aeinrst") | st.text(" a"), max_size=6))
def test_encoding_arbitrary_text_matches_sentencepiece(transducer, library, texts):
    token_ids = transducer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_merge_ties_in_repeated_spaces_match_sentencepiece(transducer, library):
    texts = [
        " " * count + suffix for count in range(70) for suffix in ("", "the", "\n")
    ]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def generate_normal_pieces(rng):
    texts = "▁ a b c f i ▁a ▁ab ab bc abc ca cab fi ▁fi".split()
    return [(text, -rng.uniform(1, 9), NORMAL) for text in texts]


def add_normalization_rules(content, rule_name="nmt_nfkc"):
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return content + normalizer.serialized_model_proto()


def assert_matches_sentencepiece(content, samples):
    reference = SentencePieceProcessor(model_proto=content)
    transducer = PieceTransducer(parse_piece_model(content))
    token_ids = transducer.encode(pa.array(samples))
    assert token_ids.to_pylist() == reference.encode(samples)
    assert transducer.decode(token_ids).to_pylist() == reference.decode(
        token_ids.to_pylist()
    )


def test_unigram_model_handles_normalization_rules_and_unknown_characters():
    rng = random.Random(1)
    content = add_normalization_rules(
        build_serialized_model(generate_normal_pieces(rng))
    )
    samples = ["".join(rng.choices("aabbcc  \tａﬁz한é", k=n % 25)) for n in range(500)]
    assert_matches_sentencepiece(content, samples)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(3))
def test_user_defined_pieces_are_not_split_or_normalized(algorithm, seed):
    rng = random.Random(seed)
    user_pieces = [
        (text, 0, USER_DEFINED) for text in ("<x>", "<x>>", "ａb", "bca", "i", "▁<y>")
    ]
    normal_pieces = [piece for piece in generate_normal_pieces(rng) if piece[0] != "i"]
    content = add_normalization_rules(
        build_serialized_model(normal_pieces + user_pieces, algorithm)
    )
    fragments = [*"aabbcc  ａﬁz<>", "<x>", "<x", "x>", "<y>", "＜x>"]
    samples = ["".join(rng.choices(fragments, k=n % 20)) for n in range(1000)]
    assert_matches_sentencepiece(content, samples)


def test_overlapping_user_defined_pieces_are_scored_by_length():
    normal_pieces = [(text, -1, NORMAL) for text in ("▁", "한", "ab")]
    user_pieces = [(text, 0, USER_DEFINED) for text in ("한한", "한ab")]
    assert_matches_sentencepiece(
        build_serialized_model(normal_pieces + user_pieces), ["한한ab"]
    )


def test_unigram_model_never_emits_unused_pieces():
    content = build_serialized_model(
        [*generate_normal_pieces(random.Random(0)), ("aa", 0, UNUSED)]
    )
    assert_matches_sentencepiece(content, ["aa", "baaab aa"])


@pytest.mark.parametrize("name", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_bmp_character_normalization_matches_sentencepiece(name):
    content = add_normalization_rules(build_serialized_model([("a", -1, NORMAL)]), name)
    characters = [
        chr(code) for code in range(1, 0x10000) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"{c}\u0301 E{c}" for c in characters]
    normalized = parse_piece_model(content).normaliser.apply(pa.array(texts))
    assert normalized.to_pylist() == SentencePieceProcessor(
        model_proto=content
    ).normalize(texts)


def test_decodes_control_pieces_incomplete_utf8_and_invalid_ids(spark, library):
    valid_sequences = [
        [1, 272, 272, 2],
        [0, 272],
        [3 + 0xE2, 3 + 0x96, 272],
        [3 + 0x20, 272],
        [2],
        [],
    ]
    rows = list(enumerate([*valid_sequences, None, [None, -1, 10**6]]))
    model = read_default_piece_model(spark, os.environ["TOKENIZER_DIR"])
    decoded_df = decode_documents(
        make_df(spark, rows, "doc_id int, token_ids array<int>"), model
    )
    assert collect_sorted_by_id(decoded_df, "text") == library.decode(
        [*valid_sequences, [], [0, 0, 0]]
    )


@pytest.mark.parametrize(
    "content",
    [
        build_serialized_model([("a", 0, UNUSED)], BPE),
        build_serialized_model([("a b", 0, USER_DEFINED)]),
        b"no model",
    ],
)
def test_rejects_unsupported_or_malformed_models(content):
    with pytest.raises(ValueError):
        parse_piece_model(content)
