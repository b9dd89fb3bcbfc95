"""Tests that multi-hop shuffles bound each task's fan-out and fan-in without changing results."""

import numpy as np
import pytest

from tests.llm.corpora import (
    brute_force_jaccard_join,
    find_repeated_positions,
    generate_texts_with_duplicates,
    true_runs,
    words,
)
from tonnewise.llm import directory
from tonnewise.llm.blocks import BLOCK_BYTES
from tonnewise.llm.directory import KEYS_PER_BUCKET, FAN_OUT, plan_shuffle_hops
from tonnewise.llm.jaccard_join import find_similar_documents
from tonnewise.llm.substring_dedup import remove_repeated_passages
from tonnewise.llm.suffix_dedup import remove_repeated_bytes
from tonnewise.llm.texts import WORD_BYTES


@pytest.fixture(params=[3, 2], ids=["one level of relays", "two levels of relays"])
def relays(request, monkeypatch):
    monkeypatch.setattr(directory, "FAN_OUT", request.param)


@pytest.mark.parametrize(
    ("corpus_bytes", "length"), [(3 * 10**10, 1), (10**12, 2), (10**14, 2), (10**15, 3)]
)
def test_shuffle_hops_bound_fan_out_and_hot_key_fan_in(corpus_bytes, length):
    hops = plan_shuffle_hops(corpus_bytes // WORD_BYTES // KEYS_PER_BUCKET, key_bytes=4)
    assert len(hops) == length
    hashes = np.random.default_rng(0).integers(
        2**64, size=KEYS_PER_BUCKET, dtype=np.uint64
    )
    senders_per_key = corpus_bytes / BLOCK_BYTES
    for hop in hops:
        assert len(np.unique(hop.receivers(0, hashes // hop.sender_ranges))) <= FAN_OUT
        assert senders_per_key / hop.teams <= FAN_OUT
        senders_per_key = hop.teams
    assert senders_per_key == 1


def test_multi_hop_passage_dedup_matches_brute_force(documents, relays):
    texts = generate_texts_with_duplicates(11)
    rows = sorted(
        remove_repeated_passages(documents(texts), 35, 5000)
        .select("document.doc_id", "spans")
        .collect()
    )
    masks = find_repeated_positions([tuple(words(text)) for text in texts], 35)
    assert [list(map(tuple, row.spans)) for row in rows] == list(map(true_runs, masks))


def test_multi_hop_byte_dedup_matches_brute_force(documents, relays):
    texts = generate_texts_with_duplicates(12)
    rows = sorted(
        remove_repeated_bytes(documents(texts), 200, 5000)
        .select("doc_id", "spans")
        .collect()
    )
    masks = find_repeated_positions([(text or "").encode() for text in texts], 200)
    assert [list(map(tuple, row.spans)) for row in rows] == list(map(true_runs, masks))


def test_multi_hop_jaccard_join_matches_brute_force(documents, relays):
    texts = generate_texts_with_duplicates(13)
    result_df = find_similar_documents(documents(texts), block_bytes=5000).drop(
        "leader"
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_join(
        texts, 5, 80
    )
