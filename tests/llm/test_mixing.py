"""Tests for source mixing: weighted targets with a rate cap, and the per-document copy counts derived from them."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tonnewise.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tonnewise.operators import joins


def compute_expected_targets(sizes, weights, max_rate):
    """Compute targets by repeatedly capping sources and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(max_rate * sizes[i] for i in capped)
        size_per_weight = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            max_rate * size if i in capped else size_per_weight * weights[i]
            for i, size in enumerate(sizes)
        ]
        over_cap = {i for i, size in enumerate(sizes) if targets[i] > max_rate * size}
        if not over_cap:
            return targets
        capped |= over_cap


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(
    frame, many_slices
):
    rng = random.Random(1)
    sources = [
        *sorted(["", "Z", "a", "é", "\uffff", "😀", *(f"s{i}" for i in range(40))]),
        None,
    ]
    sizes = [rng.choice([0, 3, 50, 400, 900, 20_000]) for _ in sources]
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    targets_df = compute_source_targets(
        frame("source string, source_size bigint", list(zip(sources, sizes))), (5, 2, 1)
    )
    expected = dict(zip(sources, compute_expected_targets(sizes, weights, 3)))
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_named_weights_and_unreachable_target_size(frame):
    sizes_df = frame(
        "source string, source_size bigint",
        [("a", 10), ("b", 30), (None, 20), ("unlisted", 40)],
    )
    weights = {"a": 6, "b": 1, None: 1}
    rates = {
        row.source: row.rate
        for row in compute_source_targets(sizes_df, weights).collect()
    }
    assert rates == pytest.approx({"a": 3, "b": 35 / 30, None: 35 / 20, "unlisted": 0})
    assert {
        row.rate for row in compute_source_targets(sizes_df, weights, share=9).collect()
    } == {0, 3}


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_documents_are_sampled_deterministically_at_source_rate(
    documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    sources = rng.choices(["a", "b", "hot", None], [1, 15, 60, 24], k=6000)
    docs = documents(
        [
            (doc_id, "w " * rng.randrange(9), source)
            for doc_id, source in enumerate(sources)
        ]
    )
    plan = plan_mix(docs, (5, 2, 1)).collect()
    assert all(
        row.copies in (math.floor(row.rate), math.ceil(row.rate)) and row.copies <= 3
        for row in plan
    )
    for source in set(sources):
        source_rows = [row for row in plan if row.document.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.12
        )

    mixed_df = mix_sources(docs.repartition(5), (5, 2, 1))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.document.doc_id: row.copies for row in plan}
    )


def test_edge_case_rows(documents):
    docs = documents(
        [
            (1, "a b", "x"),
            (1, "a b", "x"),
            (None, "w " * 100_000, "x"),
            (2, None, "x"),
            (3, "", "empty"),
        ]
    )
    plan = [
        (row.document.doc_id, row.size, row.copies)
        for row in plan_mix(docs, [1]).collect()
    ]
    assert Counter(plan) == Counter(
        [(1, 2, 1), (1, 2, 1), (None, 100_000, 1), (2, 0, 1), (3, 0, 0)]
    )
    assert {
        row.source_size for row in plan_mix(docs, [1], size=col("doc_id")).collect()
    } == {4, 3}
    assert mix_sources(documents([]), [1]).collect() == []
