"""Tests that run the jobs with production parameters on the sample documents and compare with brute-force results."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    brute_force_jaccard_join,
    find_benchmark_hits,
    digest,
    encode_with_reference_tokenizer,
    rank_collocations,
    find_repeated_positions,
    true_runs,
    words,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tonnewise.llm import queries
from tonnewise.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def folder(sample_data):
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    """Return the sample texts keyed by doc_id, in ascending doc_id order."""
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def kept(items, mask):
    return [item for item, is_removed in zip(items, mask) if not is_removed]


def test_near_duplicate_groups(spark, folder, texts):
    ids = list(texts)
    expected = [
        (ids[doc_index], size, ids[component_index], n_links)
        for doc_index, size, component_index, n_links in brute_force_jaccard_join(
            texts.values(), 5, 80
        )
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(
        queries.near_duplicate_groups(spark, folder, count_links=True), expected
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, folder), [row[:3] for row in expected]
    )


def test_repeated_byte_report(spark, folder, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(true_runs(mask)),
            sha256(bytes(kept(data, mask))).hexdigest(),
        )
        for doc_id, data, mask in zip(
            texts, encoded, find_repeated_positions(encoded, 200)
        )
    ]
    assert_same_rows(queries.repeated_byte_report(spark, folder), expected)


def test_repeated_passage_report(spark, folder, texts):
    word_sequences = [tuple(words(text)) for text in texts.values()]
    expected = [
        (
            doc_id,
            len(doc_words),
            sum(mask),
            sha256(" ".join(kept(doc_words, mask)).encode()).hexdigest(),
        )
        for doc_id, doc_words, mask in zip(
            texts, word_sequences, find_repeated_positions(word_sequences, 35)
        )
    ]
    assert_same_rows(queries.repeated_passage_report(spark, folder), expected)


def test_token_count_report(spark, folder, texts):
    counts = map(
        len,
        encode_with_reference_tokenizer(
            resolve_tokenizer_path("byte_bpe_50k.json"), texts.values()
        ),
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in zip(texts, counts)
    ]
    assert_same_rows(
        queries.token_count_report(spark, folder).drop("n_direct", "n_merged"), expected
    )


def test_export_token_ids(spark, folder, texts):
    encoded = [
        np.array([*ids, 1], "<u4")
        for ids in encode_with_reference_tokenizer(
            resolve_tokenizer_path("word_bpe_49k.json"), texts.values()
        )
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert_same_rows(queries.export_token_ids(spark, folder), expected)


def test_source_mix_and_packing_preserve_word_counts(spark, folder, texts):
    sizes = {doc_id: len(words(text)) for doc_id, text in texts.items()}
    mix_rows = queries.source_mix_report(spark, folder).collect()
    assert {row.doc_id: row.size for row in mix_rows} == sizes and all(
        row.taken <= 3 * row.size for row in mix_rows
    )
    assert sum({row.source: row.target for row in mix_rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert (
        dict(
            queries.packed_sequences(spark, folder)
            .groupBy("doc_id")
            .sum("n_tokens")
            .collect()
        )
        == sizes
    )


def test_source_mix_targets_match_iterative_redistribution(spark, folder):
    sizes = Counter()
    for source, text in to_sorted_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["source", "text"])
    ):
        sizes[source] += len(words(text))
    weights, targets = dict(zip(sorted(sizes), cycle([5, 2, 1]))), {}
    while weights:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 3.0 * sizes[source]
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: size_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    assert_same_rows(
        queries.source_mix_report(spark, folder).select("source", "target").distinct(),
        targets.items(),
    )


def test_top_collocations(spark, folder):
    expected = rank_collocations(
        to_sorted_tuples(
            pq.read_table(f"{folder}/documents.parquet", columns=["lang", "text"])
        )
    )
    assert len(expected) > 100
    assert_same_rows(
        queries.top_collocations(spark, folder).drop("counted_in"), expected
    )


def test_contamination_report(spark, folder, texts):
    hits = find_benchmark_hits(
        texts.values(),
        to_sorted_tuples(pq.read_table(f"{folder}/benchmark.parquet")),
        10,
    )
    expected = [
        (doc_id, len(mask), sum(mask), len(ids), digest(",".join(ids)), any(mask))
        for doc_id, (mask, ids) in zip(texts, hits)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.contamination_report(spark, folder), expected)
