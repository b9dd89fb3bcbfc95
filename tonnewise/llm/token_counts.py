"""Exact BPE token counts with a fast path for pre-tokens that encode to a single token.

A pre-token in the vocabulary usually encodes to that one token, but the merge order does not guarantee it.
Every vocabulary string is therefore encoded once before the job starts. Pre-tokens verified to produce a single
token are counted directly, and only the rest go through the BPE merges.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tonnewise.llm.arrays import sum_segments
from tonnewise.llm.tokenizing import PieceCache, load_tokenizer

COUNT_COLUMNS = ("n_tokens", "n_direct", "n_merged")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each text's tokens as the tokenizers library does, without adding BOS/EOS tokens or truncating.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, and the number of pre-tokens that
    took the fast path (``n_direct``) or went through BPE merges (``n_merged``). A special token's string counts as one
    token. A null text is treated as empty. Rows are processed independently with no shuffle, so ids may be duplicated
    or null. Other columns are ignored, and empty input returns no rows. Task memory grows with the longest text.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    single_token_strings = find_single_token_strings(tokenizer)
    cache = PieceCache(
        docs.sparkSession,
        _count_string_tokens,
        tokenizer,
        single_token_strings,
        _compile_added_token_pattern(tokenizer),
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, piece_counts, bounds in cache.portions(batches):
            totals = sum_segments(
                piece_counts.flatten().to_numpy().reshape(-1, len(COUNT_COLUMNS)),
                bounds,
            )
            byte_lengths = pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64())
            counts = dict(zip(COUNT_COLUMNS, np.ascontiguousarray(totals.T)))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": byte_lengths, **counts}
            )

    input_df = docs.select("doc_id", "text")
    metric_fields = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in ("n_bytes", *COUNT_COLUMNS))
    )
    return input_df.mapInArrow(
        count_partition_tokens, StructType([input_df.schema["doc_id"], *metric_fields])
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token when seen as a pre-token."""
    model = tokenizer.model
    return frozenset(
        string
        for string in tokenizer.get_vocab(False)
        if len(model.tokenize(string)) == 1
    )


def _compile_added_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and tokenizer.normalizer)
        for token in added_tokens
    ):
        raise ValueError(
            "the tokenizer needs a pre-tokenizer, and its added tokens must match literally"
        )
    longest_first = sorted(
        (token.content for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")


def _count_string_tokens(
    strings: list[str], tokenizer: Tokenizer, whole: frozenset[str], added: re.Pattern
) -> list[tuple[int, int, int]]:
    """Return the ``COUNT_COLUMNS`` values for each string."""
    normalizer = tokenizer.normalizer
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    counts = []
    for string in strings:
        parts = added.split(string)
        n_tokens = len(parts) - 1
        n_direct = 0
        n_merged = 0
        for part in parts:
            for pre_token, _ in pre_tokenize(
                normalizer.normalize_str(part) if normalizer else part
            ):
                if pre_token in whole:
                    n_direct += 1
                else:
                    n_merged += 1
                    n_tokens += len(tokenize(pre_token))
        counts.append((n_tokens + n_direct, n_direct, n_merged))
    return counts
