from collections import Counter, defaultdict

import pytest

from faregate.llm.corpus import read_corpus
from faregate.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from faregate.llm.queries import source_mix
from tests.llm.building import make_df

SCHEMA = "doc_id bigint, text string, source string"


def compute_water_filling_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def check_source_mixture(rows, slack):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = compute_water_filling_targets(
        sizes, weights, 1.5 * sum(sizes.values()), 2
    )
    for source, group in rows_by_source.items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in group)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        deviation = abs(sum(row.taken for row in group) - targets[source])
        assert deviation <= slack * max(row.size for row in group) + 1e-6


def test_sources_meet_their_targets_within_half_a_document(spark, data_dir):
    rows = source_mix(spark, data_dir).collect()
    texts = dict(read_corpus(spark, data_dir).select("doc_id", "text").collect())
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    check_source_mixture(rows, slack=0.5)


def test_includes_all_edge_case_rows(spark, odd_dir, as_if_large):
    rows = source_mix(spark, odd_dir).collect()
    assert len(rows) == read_corpus(spark, odd_dir).count()
    assert [row.size for row in rows if row.doc_id in (30, 31, 32)] == [0, 0, 0]
    assert len({row.repeats for row in rows if row.doc_id == 2}) == 1
    check_source_mixture(rows, slack=3)


def test_handles_empty_input(spark, empty_dir):
    assert source_mix(spark, empty_dir).count() == 0


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(
        spark, [(n, "w " * (1 + n % 7), "hot") for n in range(600)], SCHEMA
    )
    weights_df = make_df(spark, [("hot", 1.0)], "source string, weight double")

    def sample_doc_ids(df, seed):
        return sorted(
            row.doc_id for row in mix_sources(df, weights_df, 0.5, 2, seed).collect()
        )

    assert (
        sample_doc_ids(docs_df, 1)
        == sample_doc_ids(docs_df.repartition(5), 1)
        != sample_doc_ids(docs_df, 2)
    )


def test_mix_caps_at_max_epochs_and_drops_unweighted_sources(spark):
    docs_df = make_df(spark, [(n, "w w", "abcd"[n % 4]) for n in range(40)], SCHEMA)
    weights_df = make_df(
        spark, [("a", 9.0), ("b", 1.0), ("c", 0.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, share=10, max_epochs=2.5)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 25, "b": 25}


def test_mix_preserves_columns_and_uses_no_python_udfs(spark, odd_dir, as_if_large):
    docs_df = read_corpus(spark, odd_dir)
    weights_df = assign_cyclic_weights(docs_df, [1])
    mixed_df = mix_sources(docs_df, weights_df, share=2, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    nonempty_source_rows = [row for row in docs_df.collect() if row.source != ""]
    assert Counter(mixed_df.collect()) == Counter(2 * nonempty_source_rows)
    plan = (
        plan_mix(docs_df, weights_df, 1, 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
