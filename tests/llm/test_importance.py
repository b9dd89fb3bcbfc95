"""Tests that importance resampling keeps documents similar to the target and samples in proportion to the weights."""

import math
import random
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tonnewise.llm.corpus import read_documents, read_labels, uniform
from tonnewise.llm.importance import (
    ResamplingConfig,
    fit_log_ratios,
    is_sampled,
    filter_resampled,
    resample_documents,
)

TOKEN_PATTERN = rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+"


def combine_hashes(left: int, right: int) -> int:
    value = (left ^ left >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = ((value ^ value >> 27) + right) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


@cache
def token_hash(token: bytes) -> int:
    chunks = {
        offset: int.from_bytes(token[offset : offset + 8], "little")
        for offset in range(0, len(token), 8)
    }
    return (
        sum(
            combine_hashes(chunk, offset << 32 or len(token))
            for offset, chunk in chunks.items()
        )
        % 2**64
    )


def ngram_buckets(text: str | None) -> list[int]:
    """Hash every unigram and bigram into one of 65,536 buckets, processing one token at a time."""
    tokens = [
        token_hash(token) for token in re.findall(TOKEN_PATTERN, (text or "").encode())
    ]
    lagged = zip(tokens, [None, *tokens], [None, None, *tokens])
    repeat_encoded = [
        1 if token == lag1 else 2 if token == lag2 else token
        for token, lag1, lag2 in lagged
    ]
    return [
        value >> 48
        for value in tokens
        + [
            combine_hashes(a, 2**64 - 1 - b)
            for a, b in zip([0, *repeat_encoded], repeat_encoded)
        ]
    ]


def test_log_ratios_weights_keys_and_sample_match_python_reference(documents):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randrange(1, 200)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    docs = documents(texts)
    doc_buckets = list(map(ngram_buckets, texts))
    raw_counts, target_counts = (
        Counter(bucket for buckets in subset for bucket in buckets)
        for subset in (doc_buckets, doc_buckets[:100])
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        b: math.log(0.99 * (target_counts[b] + 10) / (count * scale + 10) + 0.01)
        for b, count in raw_counts.items()
    }
    assert list(
        fit_log_ratios(docs, docs.where("doc_id < 100"))[list(log_ratios)]
    ) == pytest.approx(list(log_ratios.values()))

    log_weights = [
        256 * sum(map(log_ratios.get, buckets)) / len(buckets) if buckets else -math.inf
        for buckets in doc_buckets
    ]
    samples = []
    for seed in (0, 1):
        ranked_df = resample_documents(
            docs, docs.where("doc_id < 100"), 60, ResamplingConfig(seed=seed)
        )
        noise = uniform(lit("resampling"), lit(seed), col("member")).alias("noise")
        rows = sorted(
            ranked_df.select(
                "doc_id", "log_weight", "sample_key", "kept", is_sampled(0.5), noise
            ).collect()
        )
        sample_keys = [
            log_weight - math.log(-math.log(row.noise))
            for log_weight, row in zip(log_weights, rows, strict=True)
        ]
        assert [row.log_weight for row in rows] + [
            row.sample_key for row in rows
        ] == pytest.approx(log_weights + sample_keys)
        ranked_ids = sorted(range(len(texts)), key=lambda doc_id: -sample_keys[doc_id])
        samples.append({row.doc_id for row in rows if row.kept})
        assert samples[-1] == set(ranked_ids[:60])
        assert {row.doc_id for row in rows if row[4]} == set(
            ranked_ids[: len(texts) // 2]
        )
    assert len(samples[0] - samples[1]) > 10


def test_recovers_held_out_labels(spark, sample_data):
    docs, labels_df = (
        read(spark, f"{sample_data}/sf0.01") for read in (read_documents, read_labels)
    )
    resampled_df = resample_documents(
        docs, labels_df.where("quality = 1 AND doc_id % 3 > 0")
    )
    held_out_df = resampled_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_drops_junk_despite_in_vocabulary_words_or_clean_prefix(documents):
    rng = random.Random(1)
    good_texts = [generate_text(rng, 150) for _ in range(200)] + [
        generate_text(rng, 30_000)
    ]
    # Synthetic, deliberately corrupted text.
    junk_texts = [
        "tor " * 300,
        generate_text(rng, 200).upper().replace(" ", "!! "),
        generate_text(rng, 60) + " ###" * 900,
        None,
        " ",
    ]
    docs = documents(
        [*enumerate(good_texts + junk_texts), (5, good_texts[5]), (None, good_texts[6])]
    )
    filtered_df = filter_resampled(docs, docs.where("doc_id < 120"))
    assert filtered_df.columns == docs.columns
    assert sorted([row.doc_id for row in filtered_df.collect()], key=repr) == sorted(
        [*range(len(good_texts)), 5, None], key=repr
    )


def test_sample_is_top_k_by_key_and_proportional_to_weights(documents, many_slices):
    docs = documents(["red" if i % 2 else "blue" for i in range(6000)])
    target_df = docs.where("doc_id % 2 = 1 OR doc_id % 6 = 0")
    rows = resample_documents(
        docs,
        target_df,
        300,
        ResamplingConfig(passage_tokens=1, prior_count=0, smoothing=0),
    ).collect()
    rows.sort(key=lambda row: -row.sample_key)
    assert [(row.sample_rank, row.kept) for row in rows] == [
        (rank, rank <= 300) for rank in range(1, 6001)
    ]
    # Both n-grams of "red" are three times as likely in the target as those of "blue", so it is sampled at 9:1 odds.
    log_weights = {row.doc_id % 2: row.log_weight for row in rows}
    assert log_weights == pytest.approx(
        {1: 2 * math.log(1.5), 0: 2 * math.log(0.5)}, abs=0.01
    )
    assert sum(row.doc_id % 2 for row in rows[:300]) / 300 == pytest.approx(
        0.9, abs=0.05
    )


def test_empty_target_keeps_all_non_null_texts(documents):
    docs = documents(["some text", "other text", None])
    rows = resample_documents(docs, docs.limit(0)).collect()
    assert {row.doc_id: row.kept for row in rows} == {0: True, 1: True, 2: False}
    assert resample_documents(documents([]), docs).collect() == []
