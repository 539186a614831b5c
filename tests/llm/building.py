"""Helpers for building small test corpora. All texts, addresses and keys are synthetic."""

import random

from pyspark.sql import functions as F

from faregate.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that collide with the operators' output and temporary columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "size source_size target repeats key draw weight score predicted lang_pred pii shard "
    "SHARD_DEPTH token_ids n_shingles component_id digest count length vector place point node "
    "first a b slot path start value _computed _mix _key _size _slot _entry _bucket _id _accepted "
    "_number _salt _slice _serial _origin dotted.name"
).split()


def make_df(spark, rows, schema):
    return create_local_df(spark, rows, schema)


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted_by_id(df, *columns):
    """Collect the given columns, sorted by the DataFrame's first column."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def generate_words(seed, num_words, syllables="ka lo mi nu pe ra si to"):
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, **options):
    return " ".join(generate_words(seed, num_words, **options))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark):
    regular_rows = [(n, generate_text(n, 60), "xx", f"s{n % 3}", 1) for n in range(30)]
    edge_case_rows = [
        (30, None, "xx", "s0", None),
        (31, "", None, None, 0),
        (32, " \t\n", "xx", "", 3),
        (33, "12 34 !?", "xx", "s1", 8),
        (34, generate_text(34, 60_000) + " last@example.org", "xx", "s2", 1),
        (35, "=" * 30_000, None, "s2", 1),
        (36, "kalo \x00 😀 ▁ 한글", "xx", "😀", 1),
        (37, generate_text(1, 60), "xx", "s1", 1),
        (None, generate_text(38, 60), "xx", None, 1),
        (None, None, None, None, None),
        regular_rows[2],
        regular_rows[2],
    ]
    return with_conflicting_columns(
        make_df(spark, regular_rows + edge_case_rows, DOCUMENTS_SCHEMA)
    )


def make_edge_case_embeddings(spark):
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [2.0, 0.0, 0.0]),
        (2, [2.0]),
        (3, [0.0, 1.0, 0.0]),
        (3, [0.0, 1.0, 0.0]),
        (4, [0.0, 0.0, 0.0]),
        (5, []),
        (6, [-1.0, 0.0, 0.0]),
        (7, [1.0, None, 0.0]),
        (8, [float("inf"), 0.0, 0.0]),
        (50, None),
        (100, [float("nan"), 0.0, 0.0]),
        (None, [1.0, 0.0, 0.0]),
    ]
    return with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
