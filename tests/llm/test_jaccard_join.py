"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    brute_force_jaccard_join,
    make_near_duplicate,
    generate_text,
    generate_texts_with_duplicates,
)
from tonnewise.llm import jaccard_join
from tonnewise.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from tonnewise.llm.prefix_tree import PrefixTree

SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=300, database=None)
@given(SETS_STRATEGY, SETS_STRATEGY, st.sampled_from([30, 50, 80, 100]))
def test_prefix_tree_does_not_prune_similar_pairs(indexed_sets, probe_sets, percent):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + n_unique for tokens, n_unique in sets]
        )

    expected = [
        [
            100 * len(a & b) >= percent * (len(a | b) + n_unique_a + n_unique_b)
            for b, n_unique_b in probe_sets
        ]
        for a, n_unique_a in indexed_sets
    ]
    assert (
        PrefixTree(*to_arrays(indexed_sets))
        .similar(*to_arrays(probe_sets), percent)
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("seed", "width", "percent", "sizes"),
    [
        (1, 5, 80, {}),
        (2, 5, 80, {"block_bytes": 20_000, "cell_sets": 8}),
        (3, 2, 45, {"cell_sets": 20}),
    ],
    ids=["whole families", "salted cells", "low threshold"],
)
def test_components_and_link_counts_match_brute_force(
    documents, seed, width, percent, sizes
):
    texts = generate_texts_with_duplicates(seed)
    result = find_similar_documents(documents(texts), width, percent, **sizes).drop(
        "leader"
    )
    assert sorted(map(tuple, result.collect())) == brute_force_jaccard_join(
        texts, width, percent
    )


def test_set_with_many_unique_shingles_keeps_all_links(documents):
    texts = [" ".join(map(str, range(count))) for count in (104, 124)]
    result = find_similar_documents(documents(texts)).drop("leader")
    assert sorted(map(tuple, result.collect())) == [(0, 100, 0, 1), (1, 120, 0, 1)]


def test_connecting_large_groups_first_preserves_components(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FEW_CELLS", 2)
    texts = generate_texts_with_duplicates(5)
    result = find_similar_documents(
        documents(texts), count_links=False, cell_sets=3
    ).drop("leader")
    assert sorted(map(tuple, result.collect())) == [
        row[:3] for row in brute_force_jaccard_join(texts, 5, 80)
    ]


def test_link_counts_are_correct_when_large_group_contains_clique(
    documents, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "FEW_CELLS", 2)
    texts = generate_texts_with_duplicates(13)
    result = find_similar_documents(documents(texts), cell_sets=3).drop("leader")
    assert sorted(map(tuple, result.collect())) == brute_force_jaccard_join(
        texts, 5, 80
    )


@pytest.fixture
def counts(monkeypatch):
    """Record the number of distinct cell probes in each probe step of the joins a test runs."""

    def counting_probe(search, cells_df, probes_df):
        probe_counts.append(probes_df.distinct().count())
        return original_probe(search, cells_df, probes_df)

    probe_counts = []
    original_probe = jaccard_join._SimilaritySearch.probe
    monkeypatch.setattr(jaccard_join._SimilaritySearch, "probe", counting_probe)
    return probe_counts


@pytest.mark.parametrize("count_links", [False, True])
def test_large_group_avoids_pairwise_cell_comparison(documents, counts, count_links):
    rng = random.Random(6)
    original = generate_text(rng, 200)
    docs = documents([make_near_duplicate(rng, original, 1) for _ in range(3000)])
    rows = find_similar_documents(docs, count_links=count_links, cell_sets=8).collect()
    assert {row.component_id for row in rows} == {0}
    assert not count_links or {row.n_links for row in rows} == {2999}
    # Comparing every pair of cells in the group would take about 15,000 probes.
    assert sum(counts) < 400


def test_outliers_in_sparse_group_stop_probing_at_first_link_and_preserve_components(
    documents, counts
):
    rng = random.Random(7)
    original = generate_text(rng, 200)
    texts = [make_near_duplicate(rng, original, rng.randint(1, 4)) for _ in range(1500)]
    texts += [make_near_duplicate(rng, original, 6) for _ in range(4)]
    expected = [row[:3] for row in brute_force_jaccard_join(texts, 5, 80)]
    assert len({component for _, _, component in expected}) > 1
    result = find_similar_documents(
        documents(texts), count_links=False, cell_sets=8
    ).drop("leader")
    assert sorted(map(tuple, result.collect())) == expected
    # Probing every cell with all of the outliers would take about 2,500 probes.
    assert sum(counts) < 1000


def test_threshold_is_inclusive(documents):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    component_by_id = {
        row.doc_id: row.component_id
        for row in find_similar_documents(documents(texts)).collect()
    }
    assert component_by_id == {0: 0, 1: 0, 2: 2, 3: 3}


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(documents):
    rng = random.Random(4)
    text, other_text, unique_text = (generate_text(rng, 200) for _ in range(3))
    expected = [(7, text), (7, other_text), (None, unique_text), (8, None), (9, "")]
    docs = documents([*expected, (7, text), (None, make_near_duplicate(rng, text, 1))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        [(row.doc_id, row.text) for row in deduplicated_df.collect()], key=repr
    ) == sorted(expected, key=repr)


def test_tie_break_on_same_id_and_text_is_independent_of_input_order(frame):
    rows = [(1, "the same text", source) for source in ("b", "a", "c")]
    for ordered_rows in (rows, rows[::-1]):
        docs = frame(
            "doc_id bigint, text string, source string", ordered_rows
        ).coalesce(1)
        assert [row.source for row in drop_near_duplicates(docs).collect()] == ["a"]


def test_empty_input(documents):
    assert find_similar_documents(documents([])).collect() == []
