"""Tests that sequence packing places every token exactly once, in the best-fit bin that satisfies the constraints."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tonnewise.llm.packing import pack_best_fit, fill_sequences, pack_documents

ITEM_STRATEGY = st.tuples(st.integers(1, 10), st.integers(0, 4), st.integers(0, 9))


def brute_force_best_fit(items, capacity, max_sources):
    bins = []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= capacity
            and cluster not in {item[2] for item in bin_items}
            and len({source, *(item[1] for item in bin_items)}) <= max_sources
        ]
        negated_load, bin_id = min(candidates, default=(0, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_id].append((size, source, cluster))
        yield bin_id, -negated_load


@settings(deadline=None, database=None)
@given(st.lists(ITEM_STRATEGY, min_size=1, max_size=60), st.integers(1, 3))
def test_best_fit_successor_search_matches_brute_force(items, max_sources):
    assert list(pack_best_fit(*zip(*items), 10, max_sources)) == list(
        brute_force_best_fit(items, 10, max_sources)
    )


def test_all_tokens_are_packed_tightly_within_constraints(documents, configure):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(2.7, 1)) + 1 for _ in range(1500)] + [
        100,
        200,
        30_001,
    ]
    sources = ["hot"] * 3 + [*"abcde", None]
    rows = [(i, f"w{i} " * size, rng.choice(sources)) for i, size in enumerate(sizes)]
    rows += [(2000 + i, rows[0][1], "hot") for i in range(200)] + rows[5:30]
    packed_rows = pack_documents(
        documents(rows), capacity=100, max_sources=2, shard_pieces=500
    ).collect()

    bins = defaultdict(list)
    chunks_by_doc = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.bin_offset, row.start)):
        assert (
            row.bin_offset
            == sum(chunk.n_tokens for chunk in bins[row.bin_id])
            <= 100 - row.n_tokens
        )
        bins[row.bin_id].append(row)
        chunks_by_doc[row.doc_id, row.copy].append((row.start, row.n_tokens))
    texts = {doc_id: text for doc_id, text, _ in rows}
    for bin_rows in bins.values():
        assert len({row.source for row in bin_rows}) <= 2 and len(
            {texts[row.doc_id] for row in bin_rows}
        ) == len(bin_rows)
    assert len(chunks_by_doc) == len(rows)
    for (doc_id, _), ranges in chunks_by_doc.items():
        size = texts[doc_id].count(" ")
        assert sorted(ranges) == [
            (start, min(100, size - start)) for start in range(0, size, 100)
        ]
    items = sorted(
        [(row.n_tokens, row.source, row.cluster) for row in packed_rows],
        key=lambda item: (-item[0], item[2]),
    )
    unsharded_bins = {bin_id for bin_id, _ in brute_force_best_fit(items, 100, 2)}
    assert len(bins) <= 1.02 * len(unsharded_bins)

    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_rows = pack_documents(
        documents(rows[::-1]), capacity=100, max_sources=2, shard_pieces=500
    ).collect()
    assert set(rerun_rows) == set(packed_rows)


def test_custom_size_and_cluster_columns(documents):
    docs = documents([(1, "a", "x"), (2, "b", "x"), (3, "c", None)])
    packed_rows = pack_documents(
        docs, size=col("doc_id"), cluster=col("source")
    ).collect()
    bin_by_doc = {row.doc_id: row.bin_id for row in packed_rows}
    assert bin_by_doc[2] == bin_by_doc[3] != bin_by_doc[1]


def test_filled_sequences_preserve_all_document_tokens(documents, spark):
    sizes = {1: 23, 2: 7, 3: 0, None: 4}
    token_ids = {
        doc_id: [100 * size + i for i in range(size)] for doc_id, size in sizes.items()
    }
    docs = documents([(doc_id, f"{doc_id} " * sizes[doc_id]) for doc_id in [*sizes, 2]])
    tokens_df = spark.createDataFrame(
        [*token_ids.items(), (2, token_ids[2])], "doc_id bigint, ids array<int>"
    )
    packing_df = pack_documents(docs, capacity=10)
    assert sorted(
        row[1:] for row in fill_sequences(packing_df, tokens_df, capacity=10).collect()
    ) == [
        (token_ids[None], [None], [0]),
        (token_ids[2], [2], [0]),
        (token_ids[2] + token_ids[1][20:], [2, 1], [0, 7]),
        (token_ids[1][:10], [1], [0]),
        (token_ids[1][10:20], [1], [0]),
    ]
    with pytest.raises(Exception, match="do not match"):
        fill_sequences(packing_df, tokens_df.where("doc_id = 1"), capacity=10).collect()


def test_documents_without_tokens_get_no_bin(documents):
    packed_rows = pack_documents(
        documents([(1, None), (None, " "), (None, "word")])
    ).collect()
    assert {(row.doc_id, row.n_tokens, row.bin_id) for row in packed_rows} == {
        (1, 0, None),
        (None, 0, None),
        (None, 1, 0),
    }
    assert [row.bin_id for row in pack_documents(documents([None])).collect()] == [None]
    assert pack_documents(documents([])).collect() == []
