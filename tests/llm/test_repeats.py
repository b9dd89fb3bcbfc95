"""Tests for byte-level and word-level substring deduplication against brute-force sliding-window counts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_text,
    find_repeated_positions,
    generate_texts_with_duplicates,
    true_runs,
    words,
)
from tests.support import get_executed_plan
from tonnewise.llm.difference_cover import build_suffix_array
from tonnewise.llm.substring_dedup import find_long_factors, remove_repeated_passages
from tonnewise.llm.suffix_dedup import remove_repeated_bytes
from tonnewise.llm.texts import WordOffsets


def generate_two_letter_texts(seed, separator):
    rng = random.Random(seed)
    return [separator.join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 2**22]), max_size=70)
    | st.lists(st.just(1), max_size=40)
)
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("texts", "length", "sizes"),
    [
        (generate_texts_with_duplicates(1), 200, {}),
        (
            generate_texts_with_duplicates(2),
            200,
            {"block_bytes": 20_000, "shard_bytes": 16_000},
        ),
        (
            generate_two_letter_texts(3, ""),
            16,
            {"block_bytes": 300, "shard_bytes": 640},
        ),
    ],
    ids=["one pass", "salted groups", "dense repeats"],
)
def test_repeated_bytes_match_brute_force(documents, texts, length, sizes):
    encoded = [(text or "").encode() for text in texts]
    rows = remove_repeated_bytes(documents(texts), length, **sizes).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    masks = find_repeated_positions(encoded, length)
    for row in rows:
        data, mask = encoded[row.doc_id], masks[row.doc_id]
        assert (row.n_bytes, [tuple(span) for span in row.spans]) == (
            len(data),
            true_runs(mask),
        )
        assert row.kept == bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def test_byte_repeat_must_reach_min_length_within_one_document(documents):
    text = generate_text(random.Random(4), 200).encode().hex()
    texts = [f"<{text[:200]}>", f"({text[:200]})", text[300:499], text[300:499]]
    texts += [text[600:700], text[700:800], text[600:800]]
    n_removed_by_id = {
        row.doc_id: row.n_bytes - len(row.kept)
        for row in remove_repeated_bytes(documents(texts)).collect()
    }
    assert n_removed_by_id == {0: 200, 1: 200, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


@pytest.mark.parametrize(
    ("texts", "window", "block_bytes"),
    [
        (generate_texts_with_duplicates(5), 35, 1 << 22),
        (generate_texts_with_duplicates(6), 35, 15_000),
        (generate_two_letter_texts(7, " "), 15, 500),
    ],
    ids=["few blocks", "many blocks", "dense repeats"],
)
def test_repeated_passages_match_brute_force(documents, texts, window, block_bytes):
    sequences = [tuple(words(text)) for text in texts]
    rows = remove_repeated_passages(documents(texts), window, block_bytes).collect()
    assert sorted(row.document.doc_id for row in rows) == list(range(len(texts)))
    masks = find_repeated_positions(sequences, window)
    for row in rows:
        doc_id = row.document.doc_id
        assert (row.n_words, row.n_removed) == (
            len(sequences[doc_id]),
            sum(masks[doc_id]),
        )
        assert [tuple(span) for span in row.spans] == true_runs(masks[doc_id])
        assert words(row.text) == [
            word
            for word, is_removed in zip(sequences[doc_id], masks[doc_id])
            if not is_removed
        ]
        assert row.n_removed or row.text == texts[doc_id]
        assert (row.document.n_words, row.document["a.b"]) == ("n_words", "a.b")


def test_finds_repeat_spanning_factor_boundary():
    texts = WordOffsets.of(pa.array(["a b c d e f", "a b c d e", "c d e f"]))
    assert list(find_long_factors(texts, parsed=6, window=4)) == [(0, 6, 5), (2, 11, 4)]


def test_all_parse_passes_reuse_one_text_shuffle(documents):
    result = remove_repeated_passages(documents(generate_texts_with_duplicates(8)))
    result.collect()
    assert get_executed_plan(result).count("ReusedExchange") == 2


def test_duplicate_rows_count_as_repeats_and_null_ids_are_allowed(documents):
    text = generate_text(random.Random(9), 60)
    other_text = generate_text(random.Random(10), 60)
    docs = documents(
        [(1, text), (1, text), (1, other_text), (None, text), (None, None)]
    )
    passage_results = [
        (row.document.doc_id, row.text)
        for row in remove_repeated_passages(docs).collect()
    ]
    assert sorted(passage_results, key=repr) == sorted(
        [(1, ""), (1, ""), (1, other_text), (None, ""), (None, None)], key=repr
    )
    byte_results = [
        (row.doc_id, row.kept.decode()) for row in remove_repeated_bytes(docs).collect()
    ]
    assert sorted(byte_results, key=repr) == sorted(
        [(1, ""), (1, ""), (1, other_text), (None, ""), (None, "")], key=repr
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_empty_input_or_text_yields_no_spans(documents, operator, texts):
    assert [row.spans for row in operator(documents(texts)).collect()] == [[]] * len(
        texts
    )
