"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), as native Spark expressions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a set of shingles. The sketch of a union
can be computed from the sketches of its subsets. A set with fewer than ``k`` shingles is stored in full, so its
estimates are exact. Sketches can be compared or merged only if built with the same ``shingle_size`` and ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tonnewise.llm.corpus import (
    index_range,
    evaluate_once,
    text_or_empty,
    word_window_at,
    split_words,
)
from tonnewise.operators.picking import top_n_per_key

SKETCH_SIZE = 128

# Texts are sketched in chunks of this many shingles, so the arrays being sorted stay small even for long texts.
SHINGLES_PER_CHUNK = 2048

MAX_HASH = 2**63 - 1


def fingerprint_documents(
    docs: DataFrame, shingle_size: int = 5, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``sketch``, its hex ``fingerprint`` and the estimated ``n_shingles`` for each row.

    Rows are processed independently, so ids may be duplicated or null. Other columns are ignored, and empty input
    returns no rows.
    """
    sketches_df = docs.select(
        "doc_id", sketch(text_or_empty(), shingle_size, k).alias("sketch")
    )
    sketch_col = col("sketch")
    return sketches_df.withColumns(
        {
            "fingerprint": sketch_to_hex(sketch_col),
            "n_shingles": estimate_distinct_count(sketch_col, k),
        }
    )


def sketch(text: Column, shingle_size: int = 5, k: int = SKETCH_SIZE) -> Column:
    """Build the sketch of a text's shingles of ``shingle_size`` words, ignoring differences in whitespace.

    A shorter text is a single shingle. A null text or one without words produces an empty sketch.
    """

    def sketch_tokens(tokens: Column) -> Column:
        num_shingles = when(
            size(tokens) > 0, greatest(size(tokens) - (shingle_size - 1), lit(1))
        ).otherwise(0)

        def hash_chunk(chunk_index: Column) -> Column:
            starts = sequence(
                chunk_index * SHINGLES_PER_CHUNK,
                least((chunk_index + 1) * SHINGLES_PER_CHUNK, num_shingles) - 1,
            )
            return transform(
                starts,
                lambda start: xxhash64(*word_window_at(tokens, start, shingle_size)),
            )

        chunk_indices = index_range(ceil(num_shingles / SHINGLES_PER_CHUNK).cast("int"))
        empty_sketch = array().cast("array<bigint>")
        return aggregate(
            chunk_indices,
            empty_sketch,
            lambda acc, chunk_index: merge(acc, hash_chunk(chunk_index), k),
        )

    return evaluate_once(split_words(text), sketch_tokens)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge all rows of each key, such as the chapters of a book or a whole source, into one ``sketch``.

    Each task emits at most ``k`` hashes per key, so a key may have any number of rows. Null keys form their own group.
    """
    hashes_df = sketches.select(
        *keys, explode_outer("sketch").alias("sketch")
    ).distinct()
    bottom_k_df = top_n_per_key(hashes_df, keys, ["sketch NULLS LAST"], k, "_place")
    return bottom_k_df.groupBy(*keys).agg(
        sort_array(collect_list("sketch")).alias("sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets, from 0 to 1. Two empty sets have similarity 1."""
    union_size = _count_within_thresholds(array_union(left, right), left, right, k)
    return coalesce(
        try_divide(size(array_intersect(left, right)), union_size), lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty set is contained in every set. Returns null if ``reference`` is so much larger that all hashes of
    ``query`` exceed its sketch threshold.
    """
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_within_thresholds(query, query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased cardinality estimate, with a relative standard error of about 1 / sqrt(k - 2)."""
    normalized_threshold = _sketch_threshold(hashes, k).cast("double") / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        (k - 1) / normalized_threshold
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the hash value up to which a sketch contains every element of its set."""
    return coalesce(get(hashes, k - 1), lit(MAX_HASH))


def _count_within_thresholds(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the ``hashes`` that are at or below the thresholds of both sketches."""
    min_threshold = least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    return evaluate_once(
        min_threshold,
        lambda limit: size(F.filter(hashes, lambda value: value <= limit)),
    )
