"""Test that source mixing finds a min-cost max-flow allocation and samples documents to match it."""

import itertools
import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_id,
    with_clashing_columns,
)
from tipscope.llm import mixing
from tipscope.llm.flow import (
    STEPS_PER_PASS,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from tipscope.llm.mixing import cycled_weights, mix_sources

SCHEMA = "doc_id bigint, text string, source string"


def cost(used, size):
    return sum(word_index * STEPS_PER_PASS // size for word_index in range(used))


def brute_force_optimum(sizes, quotas, max_repeats):
    """Return (-max flow, min cost). By Hall's theorem, a flow is feasible if no pattern subset exceeds its capacity."""
    subsets = [
        subset
        for count in range(len(sizes))
        for subset in itertools.combinations(sizes, count + 1)
    ]
    capacities = {
        subset: sum(quotas[source] for source in set().union(*subset))
        for subset in subsets
    }
    objectives = []
    for amounts in itertools.product(
        *(range(max_repeats * size + 1) for size in sizes.values())
    ):
        allocation = dict(zip(sizes, amounts))
        if all(
            sum(allocation[pattern] for pattern in subset) <= capacities[subset]
            for subset in subsets
        ):
            objectives.append((-sum(amounts), sum(map(cost, amounts, sizes.values()))))
    return min(objectives)


def test_redistributes_excess_until_all_shares_are_within_caps():
    weights = {"a": 5, "b": 2, "c": 1}
    caps = {"a": 20, "b": 50, "c": 500, None: 9}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 20,
        "b": 50,
        "c": 30,
        None: 0,
    }
    assert allocate_capped_shares(16, weights, caps) == {
        "a": 10,
        "b": 4,
        "c": 2,
        None: 0,
    }
    assert allocate_capped_shares(9999, weights, caps) == {
        "a": 20,
        "b": 50,
        "c": 500,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = [
        ("a",),
        ("b",),
        ("c",),
        ("a", "b"),
        ("b", "c"),
        ("a", "c"),
        ("a", "b", "c"),
    ]
    sizes = {pattern: rng.choice([8, 8, 16]) for pattern in rng.sample(patterns, 3)}
    quotas = {source: rng.randrange(22) for source in "abc"}
    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)

    assert all(
        sum(flow.get(source, 0) for flow in flows.values()) <= quotas[source]
        for source in quotas
    )
    assert all(num_words >= 0 for flow in flows.values() for num_words in flow.values())
    amounts = [sum(flows[pattern].values()) for pattern in sizes]
    assert (
        -sum(amounts),
        sum(map(cost, amounts, sizes.values())),
    ) == brute_force_optimum(sizes, quotas, 2)


def test_assigns_shared_documents_to_source_without_exclusive_documents(spark):
    memberships = [["web"]] * 60 + [["science", "web", "web"]] * 40
    rows = [(doc_id, "w " * 10, sources) for doc_id, sources in enumerate(memberships)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source array<string>"
    )
    mix = mix_sources(docs, {"web": 1, "science": 1}, scale=1.2, max_repeats=2)
    assert Counter(tuple(row.taken_for) for row in mix.selection.collect()) == {
        ("web",): 60,
        ("science",): 20,
        ("science", "science"): 20,
    }
    assert sorted(mix.quotas.collect()) == [
        ("science", 400, 600, 600),
        ("web", 1000, 600, 600),
    ]


def test_mix_approximates_source_targets_regardless_of_partitioning(spark, settings):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 3000,
        *("w " * rng.randrange(200) for _ in range(1500)),
    ]
    sources = rng.choices(["hot", "b", "Z", None], [6, 2, 1, 1], k=len(texts))
    docs = with_clashing_columns(
        spark.createDataFrame(list(zip(itertools.count(), texts, sources)), SCHEMA)
    )
    weights = cycled_weights(docs, (5, 2, 1))
    assert weights == {"Z": 5, "b": 2, "hot": 1, None: 5}

    mix = mix_sources(docs, weights, scale=1.2, max_repeats=2)
    selection = collect_by_id(mix.selection)
    assert [selection[doc_id].size for doc_id in range(len(texts))] == [
        len(ascii_words(text)) for text in texts
    ]
    for quota in mix.quotas.collect():
        source_rows = [
            row
            for row in selection.values()
            if row.sources == [quota.source] and row.size
        ]
        assert (
            abs(sum(row.taken for row in source_rows) - quota.target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert max(row.copies for row in source_rows) <= min(
            min(row.copies for row in source_rows) + 1, 2
        )
    assert mix.documents.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mix.documents.collect())
    assert copy_counts == Counter(
        {doc_id: row.copies for doc_id, row in selection.items()}
    )

    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_by_id(mix_sources(docs.repartition(5), weights, 1.2, 2).selection)
        == selection
    )
    assert (
        collect_by_id(mix_sources(docs, weights, 1.2, 2, seed=1).selection) != selection
    )


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (1, "c", "s"),
        (None, "d", "s"),
        (2, None, "s"),
        (3, "e f", "other"),
    ]
    mix = mix_sources(
        spark.createDataFrame(rows, SCHEMA), {"s": 1}, scale=5, max_repeats=2
    )
    assert Counter(map(tuple, mix.documents.collect())) == Counter(2 * rows[:4])
    assert sorted(row.taken for row in mix.selection.collect()) == [0, 0, 2, 2, 8]


def test_handles_empty_input_and_rejects_too_many_patterns(spark, monkeypatch):
    mix = mix_sources(spark.createDataFrame([], SCHEMA), {})
    assert mix.quotas.count() == mix.selection.count() == mix.documents.count() == 0
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(
            spark.createDataFrame([(1, "a", "s"), (2, "b", "t")], SCHEMA), {"s": 1}
        )
