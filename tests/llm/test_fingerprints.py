"""Tests that bottom-k sketches are exact for small sets, approximate large sets closely and can be merged."""

import random
import re

import pytest
from pyspark.sql.functions import col, format_string, lit, xxhash64

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import get_executed_plan
from tonnewise.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    fingerprint_documents,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)


def make_numbered_text(start, num_shingles):
    """Return a text with ``num_shingles`` distinct shingles, made of words numbered consecutively from ``start``."""
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


def compare_sketches(frame, pairs, k):
    sketches_df = frame("a string, b string", pairs).select(
        *[sketch(col(name), k=k).alias(name) for name in "ab"]
    )
    a, b = col("a"), col("b")
    return list(
        map(
            tuple,
            sketches_df.select(
                estimate_jaccard(a, b, k),
                estimate_containment(a, b, k),
                estimate_distinct_count(a, k),
            ).collect(),
        )
    )


def test_estimates_are_exact_for_small_sets(frame):
    pairs = [
        (make_numbered_text(0, 20), make_numbered_text(10, 40)),
        ("a  b", "a\nb"),
        ("ab c", "a bc"),
        (None, " "),
        ("", "a"),
        ("a", ""),
    ]
    assert compare_sketches(frame, pairs, 128) == [
        (0.2, 0.5, 20),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(frame):
    pairs = [
        (make_numbered_text(0, 30_000), make_numbered_text(15_000, 30_000)),
        (make_numbered_text(0, 3000), make_numbered_text(0, 9000)),
    ]
    half_overlap, subset = compare_sketches(frame, pairs, 512)
    assert half_overlap == (
        pytest.approx(1 / 3, abs=0.06),
        pytest.approx(0.5, abs=0.07),
        pytest.approx(30_000, rel=0.14),
    )
    assert subset == (
        pytest.approx(1 / 3, abs=0.06),
        1.0,
        pytest.approx(3000, rel=0.14),
    )


def test_long_text_sketch_equals_bottom_k_shingle_hashes(spark, frame):
    hashes_df = spark.range(7000).select(
        xxhash64(*[format_string("w%d", col("id") + offset) for offset in range(5)])
    )
    actual = (
        frame("text string", [(make_numbered_text(0, 7000),)])
        .select(sketch(col("text")))
        .first()[0]
    )
    assert actual == sorted(row[0] for row in hashes_df.collect())[:128]


def test_merged_sketches_equal_sketch_of_full_text(frame):
    parts = [
        ("book", make_numbered_text(0, 300)),
        ("book", make_numbered_text(200, 500)),
        ("book", None),
        (None, ""),
    ]
    sketches_df = frame("key string, text string", parts).select(
        "key", sketch(col("text")).alias("sketch")
    )
    left, right, full = (
        sketch(lit(text))
        for text in (parts[0][1], parts[1][1], make_numbered_text(0, 700))
    )
    merged, expected = sketches_df.select(merge(left, right), full).first()
    assert merged == expected
    assert dict(merge_sketches_by_key(sketches_df, ["key"]).collect()) == {
        "book": expected,
        None: [],
    }


def test_equal_texts_have_equal_fingerprints_without_python_udfs(documents):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 500)]
    result_df = fingerprint_documents(
        documents([*enumerate(texts), *enumerate(texts), (None, "one")])
    )
    rows = result_df.collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == 2 * len(texts) + 1 and all(
        fingerprints[row.doc_id] == row.fingerprint for row in rows
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2] == ""
        and fingerprints[None] == fingerprints[3]
    )
    assert re.fullmatch("[0-9a-f]{2048}", fingerprints[len(texts) - 1])
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result_df))
    assert fingerprint_documents(documents([])).collect() == []
