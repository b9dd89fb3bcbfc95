"""Cached tokenization that runs once per distinct piece of text instead of once per occurrence.

A pre-tokenizer never joins a word with the whitespace, comma or period that follows it. Texts can be split at
those positions without changing any token, and most of the resulting pieces are cache hits.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tonnewise.llm.arrays import lengths_to_bounds
from tonnewise.llm.texts import WHITE_SPACE, TextBuffer, split_batches_by_bytes

# Size limits in bytes: text per cache lookup, uncached pieces per call, and the cache on each worker.
PORTION_BYTES = 6 << 20
BYTES_PER_CALL = 4 << 10
MEMORY_BYTES = 48 << 20

# Latin, Greek and Cyrillic letters lie below this code point. None of them combines with another.
SIMPLE_LETTER_CODEPOINT_LIMIT = 0x530

# Serialized normalizer and pre-tokenizer configs that give the same output piece by piece as on the whole text.
SPLIT_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
SPLIT_SAFE_PRE_TOKENIZERS = [
    BYTE_LEVEL | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [WORD_SPLIT, BYTE_LEVEL | {"use_regex": False}],
    },
]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. Only the driver needs the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_split_safe(tokenizer: Tokenizer) -> bool:
    """Return whether splitting with ``find_piece_bounds`` is known to leave this tokenizer's output unchanged."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    added_tokens = config["added_tokens"]
    return (
        all(
            step in SPLIT_SAFE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and config["pre_tokenizer"] in SPLIT_SAFE_PRE_TOKENIZERS
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            byte in WHITE_SPACE + b".,"
            for token in added_tokens
            for byte in token["content"].encode()
        )
    )


def build_word_fast_path(tokenizer: Tokenizer) -> tuple[re.Pattern, dict[int, str]]:
    """Return a regex matching single-word pieces and a ``str.translate`` table that maps each to its pre-token.

    Normalizing and pre-tokenizing a word is slower than applying the merges, so both are precomputed per letter.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not is_split_safe(tokenizer) or any(
        token.content.isalpha() for token in added_tokens
    ):
        return re.compile("(?!)"), {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = filter(str.isalpha, map(chr, range(SIMPLE_LETTER_CODEPOINT_LIMIT)))
    pre_tokens_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in letters}
    char_map = {
        letter: tokens[0][1:-1]
        for letter, tokens in pre_tokens_by_letter.items()
        if len(tokens) == 1
    }
    return re.compile(f" ?[{''.join(char_map)}]+"), str.maketrans(
        char_map | {" ": pre_tokenize(" a")[0][:-1]}
    )


def find_piece_bounds(texts: TextBuffer) -> np.ndarray:
    """Return the split offsets: text bounds, starts of whitespace runs, and commas or periods after an ASCII letter."""
    data = np.concatenate([np.zeros(3, np.uint8), texts.data])
    current, previous = data[3:], data[2:-1]
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    after_unicode_space = (previous > 127) & (
        (data[1:-2] == 0xC2) | (data[:-3] - 0xE1 < 3)
    )
    at_space = (
        ((current == 32) | (current - 9 < 5)) & (previous > 32) & ~after_unicode_space
    )
    at_punctuation = ((current == ord(",")) | (current == ord("."))) & (
        (previous | 32) - ord("a") < 26
    )
    is_boundary = np.append(at_space | at_punctuation, True)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class PieceCache:
    """Per-piece cache for ``work(strings, tokenizer, *constants)``, which returns a list of integers per string.

    The tokenizer and the constants are broadcast once. A Python worker retains broadcast values across tasks,
    so its cached results are stored in the broadcast value too.
    """

    def __init__(
        self,
        spark: SparkSession,
        work: Callable[..., Sequence],
        tokenizer: Tokenizer,
        *constants,
    ):
        self.cuts = is_split_safe(tokenizer)
        self.work = work
        empty_cache = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
        self.state = spark.sparkContext.broadcast(
            {"arguments": (tokenizer, *constants), "known": empty_cache}
        )

    def portions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray, np.ndarray]]:
        """Yield each size-limited batch, its per-piece results in order, and the rows' offsets into those results."""
        for batch in split_batches_by_bytes(batches, PORTION_BYTES):
            texts = TextBuffer.of(batch["text"])
            bounds = find_piece_bounds(texts) if self.cuts else texts.bounds
            pieces = TextBuffer(texts.data, bounds).to_arrow().dictionary_encode()
            yield batch, self._recall(pieces.dictionary).take(
                pieces.indices
            ), np.searchsorted(bounds, texts.bounds)
        # The worker outlives the task, and Arrow's memory pool would otherwise retain everything it allocated.
        pa.default_memory_pool().release_unused()

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        keys, values = self.state.value["known"]
        request_indices = pc.index_in(keys, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(keys) + np.arange(len(miss_indices))

        misses = pieces.take(miss_indices)
        computed = [
            self._work_on(batch["text"])
            for batch in split_batches_by_bytes(
                [pa.record_batch({"text": misses})], BYTES_PER_CALL
            )
        ]
        keys = pa.concat_arrays([keys, misses])
        values = pa.concat_arrays([values, *computed])
        results = values.take(cache_indices)
        is_full = keys.nbytes + values.nbytes > MEMORY_BYTES
        self.state.value["known"] = (pieces, results) if is_full else (keys, values)
        return results

    def _work_on(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        results = self.work(strings, *self.state.value["arguments"])
        bounds = lengths_to_bounds(np.fromiter(map(len, results), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            bounds, np.fromiter(chain.from_iterable(results), np.int32)
        )
