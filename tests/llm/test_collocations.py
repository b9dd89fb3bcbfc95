"""Tests for frequent phrase mining and collocation ranking against brute-force counts. All text is synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_phrases,
    generate_text,
    rank_collocations,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tonnewise.llm import collocations
from tonnewise.llm.collocations import split_score_sql, mine_collocations
from tonnewise.llm.frequent_phrases import SamplingConfig, find_frequent_phrases


@pytest.fixture
def corpus(documents):
    """Build documents with null ids from ``(language, text)`` rows."""
    return lambda rows: documents(
        [(None, text, lang) for lang, text in rows]
    ).withColumn("lang", col("source"))


def make_multilingual_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["en", "en", "sv", None, "und", ""]),
            generate_text(rng, rng.randrange(1, 200)),
        )
        for _ in range(300)
    ]
    punctuated_text = "New\tYork  CITY; new york!city?new york\vcity\fnew york\rcity:new york city 😀 ￿ é É"
    return [
        *rows,
        *[("odd", text) for text in [*EDGE_CASE_TEXTS, punctuated_text] * 4],
        ("en", generate_text(rng, 30_000)),
    ]


@pytest.mark.parametrize(
    "sampling",
    [
        SamplingConfig(),
        SamplingConfig(share=0),
        SamplingConfig(filter_bytes=64, seed=1),
    ],
    ids=["usual", "nothing proposed", "overfull filter"],
)
def test_counts_are_exact_regardless_of_sampling_config(corpus, sampling):
    rows = make_multilingual_rows()
    counts = count_phrases(rows, 4)
    expected = [
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in counts.items()
        if count >= 4
    ]
    actual = to_sorted_tuples(find_frequent_phrases(corpus(rows), 4, 4, sampling))
    assert_same_rows([row[:4] for row in actual], expected)
    if not sampling.share:
        assert {row[2::2] for row in actual} == {(0, 1), (1, 1), (2, 2), (3, 3), (4, 4)}


def test_needs_one_pass_unless_negative_border_has_frequent_phrase(corpus):
    rows = [("en", f"to be or not. {i}") for i in range(400)]
    assert {
        row.counted_in for row in find_frequent_phrases(corpus(rows), 100, 3).collect()
    } == {1}
    # Each word is a candidate, but the only text containing them in this order is not in the sample.
    phrases_df = find_frequent_phrases(
        corpus([*rows, ("en", "not to be. " * 100)]), 100, 3
    )
    assert to_sorted_tuples(
        phrases_df.where("counted_in > 1").select("phrase", "count", "counted_in")
    ) == [("not to be", 100, 2)]


@pytest.mark.parametrize(
    ("min_count", "max_words", "percent", "top"), [(4, 3, 50, 25), (3, 4, 80, None)]
)
def test_ranking_matches_brute_force(
    corpus, many_slices, monkeypatch, min_count, max_words, percent, top
):
    monkeypatch.setattr(collocations, "COMMON_PHRASES", 20)
    rows = make_multilingual_rows()
    ranked_df = mine_collocations(corpus(rows), min_count, max_words, percent, top)
    assert_same_rows(
        ranked_df.drop("counted_in"),
        rank_collocations(rows, min_count, max_words, percent, top),
    )


def test_ranking_matches_worked_example(corpus):
    texts = (
        ["a b c"] * 10
        + ["a b"] * 10
        + ["b c"] * 11
        + ["x ￿", "y 😀", "￿ z", "😀 w"] * 10
        + ["p q"] * 9
    )
    assert to_sorted_tuples(
        mine_collocations(corpus([("en", text) for text in texts])).drop(
            "lang", "counted_in"
        )
    ) == [
        (1, "b c", 21, 31, 21, 170, 677419),
        (2, "x ￿", 10, 10, 20, 170, 500000),
        (3, "y 😀", 10, 10, 20, 170, 500000),
        (4, "￿ z", 10, 20, 10, 170, 500000),
        (5, "😀 w", 10, 20, 10, 170, 500000),
        (6, "a b c", 10, 20, 21, 170, 238095),
    ]


def test_scores_are_exact_beyond_64_bits(frame):
    cases = [
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**12 + 1, 7 * 10**13 + 3, 9 * 10**12 - 1),
        (10, 10**15, 10**15),
    ]
    scores = (
        frame("a bigint, l bigint, r bigint", cases)
        .selectExpr(split_score_sql("a", "l", "r"))
        .collect()
    )
    assert [score for (score,) in scores] == [
        10**6 * count * count // (left * right) for count, left, right in cases
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [("en", None), (None, ""), ("en", "one")]],
    ids=["no rows", "no phrases"],
)
def test_returns_no_rows_without_phrases(corpus, rows):
    assert mine_collocations(corpus(rows), min_count=1).collect() == []
