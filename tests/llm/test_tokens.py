"""Tests that token counts and stored token ids match the tokenizers library's output for unsplit texts."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_text,
)
from tonnewise.llm import tokenizing
from tonnewise.llm.token_counts import count_tokens, find_single_token_strings
from tonnewise.llm.token_store import (
    read_token_store,
    build_token_manifest,
    write_token_store,
)
from tonnewise.llm.tokenizing import (
    is_split_safe,
    load_tokenizer,
    build_word_fast_path,
    resolve_tokenizer_path,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]

# Characters and strings where splitting the text could change its tokenization.
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r.,'aZs1é—«Σ\u0301\u00a0\u0085\u1680\u2003\u3000\x1c漢",
    "'ll",
    "the",
    "<|endoftext|>",
]


def generate_varied_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
        for _ in range(3000)
    ]
    return [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), *random_texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(documents, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "PORTION_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 30_000)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = generate_varied_texts()
    assert is_split_safe(load_tokenizer(tokenizer_path))
    rows = count_tokens(documents(texts), tokenizer_path).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == list(
        map(len, encode_with_reference_tokenizer(tokenizer_path, texts))
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_vocabulary_entry_unreachable_by_merges_skips_fast_path(documents, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {
        "abc"
    } and not is_split_safe(tokenizer)
    rows = count_tokens(documents([(None, "ab abc bc")] * 2), tokenizer_path).collect()
    assert [tuple(row) for row in rows] == [(None, 9, 4, 2, 1)] * 2
    assert count_tokens(documents([]), tokenizer_path).collect() == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_word_fast_path_matches_reference_tokenizer(name):
    rng = random.Random(2)
    tokenizer = load_tokenizer(resolve_tokenizer_path(name))
    word_pattern, translation_table = build_word_fast_path(tokenizer)
    letters = [*filter(str.isalpha, map(chr, range(0x600)))]
    random_words = [
        rng.choice(["", " "]) + "".join(rng.choices(letters, k=rng.randint(1, 4)))
        for _ in range(8000)
    ]
    texts = [*filter(word_pattern.fullmatch, [*random_words, " ΟΔΟΣ", "İstanbul"])]
    token_ids = [
        [
            token.id
            for token in tokenizer.model.tokenize(text.translate(translation_table))
        ]
        for text in texts
    ]
    assert len(texts) > 5000 and token_ids == encode_with_reference_tokenizer(
        resolve_tokenizer_path(name), texts
    )


def test_token_store_round_trips_ids_in_order_with_offsets(
    spark, documents, tmp_path, many_slices
):
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    texts = generate_varied_texts()
    data_dir = write_token_store(
        documents(texts), str(tmp_path), tokenizer_path, end_id=1
    )
    expected = [
        [*ids, 1] for ids in encode_with_reference_tokenizer(tokenizer_path, texts)
    ]
    parts = sorted(Path(data_dir).glob("part-*"))
    assert (
        len(parts) > 1
        and [ids for part in parts for ids in orc.read_table(part)["ids"].to_pylist()]
        == expected
    )

    offsets = accumulate(map(len, expected), initial=0)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in expected]
    manifest = sorted(map(tuple, build_token_manifest(spark, str(tmp_path)).collect()))
    assert manifest == list(
        zip(range(len(texts)), offsets, map(len, expected), checksums)
    )


def test_file_count_scales_with_input_size(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('word ', 20) AS text")
    data_dir = write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILES[1]),
        1,
        task_bytes=10_000,
    )
    doc_ids_per_file = [
        orc.read_table(part)["doc_id"].to_pylist()
        for part in sorted(Path(data_dir).glob("part-*"))
    ]
    assert len(doc_ids_per_file) == 6 and max(map(len, doc_ids_per_file)) < 150
    assert [doc_id for doc_ids in doc_ids_per_file for doc_id in doc_ids] == list(
        range(600)
    )


def test_stores_duplicate_and_null_ids_and_overwrites_existing_store(
    spark, documents, tmp_path
):
    store_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    write_token_store(
        documents([(5, "a b"), (None, "a"), (5, "a b"), (-3, None)]),
        store_dir,
        tokenizer_path,
        1,
    )
    manifest = build_token_manifest(spark, store_dir).orderBy("start").collect()
    assert [row[:3] for row in manifest] == [
        (None, 0, 2),
        (-3, 2, 1),
        (5, 3, 3),
        (5, 6, 3),
    ]
    write_token_store(documents([]), store_dir, tokenizer_path, 1)
    assert build_token_manifest(spark, store_dir).collect() == []


def test_row_indexes_and_bloom_filters_prune_row_groups(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "20k",
        }
    )
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    data_dir = write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILES[0]),
        1,
        stripe_bytes=50_000,
        index_stride=1000,
    )
    (part,) = Path(data_dir).glob("part-*")
    assert orc.ORCFile(part).nstripes > 1 and orc.ORCFile(part).row_index_stride == 1000
    assert (
        read_token_store(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )

    def count_matched_and_scanned_rows(doc_id):
        df = read_token_store(spark, str(tmp_path), [doc_id])
        n_matched = len(df.collect())
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(25_000) == (1, 1000)
    # An odd id is absent but falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(25_001) == (0, 0)
