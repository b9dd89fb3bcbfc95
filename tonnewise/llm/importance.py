"""Select documents that resemble a target distribution, using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted: one on the target documents and one on the raw
corpus. A document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, log, struct, xxhash64

from tonnewise.llm.arrays import assign_hash_buckets, combined, ranges, sum_segments
from tonnewise.llm.corpus import MEMBER_KEY_TYPE, member_key, explode_copies, uniform
from tonnewise.llm.texts import WHITE_SPACE, WordOffsets, split_batches_by_bytes
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.ordered import SlicedGroups

# Class of each byte: 0 for whitespace, 1 for letters, digits and non-ASCII bytes, 2 for punctuation and other symbols.
TOKEN_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for fitting and comparing the target and raw models.

    Attributes:
        buckets: Number of n-gram hash buckets. This fixes the model size regardless of corpus size.
        max_examples: Maximum number of target documents to fit on, chosen by id hash. The raw model uses all rows.
        prior_count: Pseudocount added to each bucket in both models, which keeps the ratio of rare buckets near 1.
        smoothing: Weight of the raw model mixed into the target model, so that no n-gram has zero probability.
        passage_tokens: Length in tokens to which each document's log weight is normalized. Otherwise document
            length would dominate the weight instead of content.
        min_log_ratio: Minimum mean log ratio per n-gram for a document to count as plausible target text.
        seed: Random seed for example selection and Gumbel noise.
    """

    buckets: int = 1 << 16
    max_examples: int = 50_000
    prior_count: float = 10.0
    smoothing: float = 0.01
    passage_tokens: int = 128
    min_log_ratio: float = -0.2
    seed: int = 0


DEFAULT_RESAMPLING = ResamplingConfig()


def resample_documents(
    docs: DataFrame,
    targets: DataFrame,
    sample_size: int | None = None,
    settings: ResamplingConfig = DEFAULT_RESAMPLING,
) -> DataFrame:
    """Sample ``sample_size`` rows that resemble the documents whose ``doc_id`` is in ``targets``.

    The size defaults to the number of rows that are plausible target text, since a larger sample would have to be
    padded with off-target text. Returns one row per input row: ``doc_id``, ``n_tokens``, ``log_weight``, ``sample_key``
    (log weight plus noise), ``sample_rank`` (1-based), ``sample_share`` (that rank as a fraction of all rows), ``kept``
    and ``member`` (its ``member_key``).

    A null text or one without tokens has weight 0 and is never kept. The noise is a hash of id and text, so results
    are deterministic and ids may be null. Duplicate rows share a rank and are kept or dropped together, even if that
    exceeds ``sample_size``. Without target text all weights are 1. Other columns are ignored, texts are read in full,
    and empty input returns no rows.
    """
    texts_df = docs.select(member_key().alias("member"), "text")
    score_batches = partial(_score, log_ratios=fit_log_ratios(docs, targets, settings))
    scored_df = texts_df.mapInArrow(
        score_batches, f"member {MEMBER_KEY_TYPE}, n_tokens bigint, mean_ratio double"
    )
    log_weight = col("mean_ratio") * 2 * settings.passage_tokens
    keyed_df = scored_df.withColumns(
        {
            "log_weight": log_weight,
            "descent": -(log_weight + _gumbel_noise(settings.seed)),
        }
    )
    deduplicated_df = keyed_df.groupBy(*keyed_df.columns).agg(
        count("*").alias("copies")
    )

    slices = SlicedGroups.of(
        deduplicated_df.withColumn("corpus", lit(0)), ["corpus"], ["descent", "member"]
    )
    plausible_count_expr = f"IF(mean_ratio >= {settings.min_log_ratio}D, copies, 0)"
    ranked = slices.with_running_sums(drawn="copies", plausible=plausible_count_expr)
    rank = col("drawn") - col("copies") + 1
    is_selected = (
        rank <= (col("all_plausible") if sample_size is None else sample_size)
    ) & (col("n_tokens") > 0)
    result_df = ranked.rows.select(
        "member.doc_id",
        "n_tokens",
        "log_weight",
        (-col("descent")).alias("sample_key"),
        rank.alias("sample_rank"),
        (rank / col("all_drawn")).alias("sample_share"),
        is_selected.alias("kept"),
        "member",
        "copies",
    )
    return explode_copies(result_df).drop("copies", "copy")


def is_sampled(share: float) -> Column:
    """Return whether a ``resample_documents`` row is selected when sampling the fraction ``share`` of all rows."""
    return (col("sample_share") <= share) & (col("n_tokens") > 0)


def filter_resampled(
    docs: DataFrame,
    targets: DataFrame,
    sample_size: int | None = None,
    settings: ResamplingConfig = DEFAULT_RESAMPLING,
    share: float | None = None,
) -> DataFrame:
    """Return the full rows selected by ``resample_documents``. If ``share`` is given, sample that fraction instead."""
    ranked_df = resample_documents(docs, targets, sample_size, settings)
    sampled_keys_df = (
        ranked_df.where("kept" if share is None else is_sampled(share))
        .select("member")
        .distinct()
    )
    keyed_df = docs.select(member_key().alias("member"), struct("*").alias("row"))
    return join_skewed_lookup(
        keyed_df, sampled_keys_df, ["member"], "left_semi"
    ).select("row.*")


def fit_log_ratios(
    docs: DataFrame, targets: DataFrame, settings: ResamplingConfig = DEFAULT_RESAMPLING
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in the target documents to that in all documents."""
    target_ids_df = targets.select("doc_id").dropna().distinct()
    examples_df = target_ids_df.orderBy(xxhash64("doc_id", lit(settings.seed))).limit(
        settings.max_examples
    )
    labels_df = broadcast(examples_df.withColumn("example", lit(True)))
    labeled_df = docs.select("doc_id", "text").join(labels_df, "doc_id", "left")
    count_buckets = partial(_count_ngram_buckets, buckets=settings.buckets)
    partial_counts_df = labeled_df.select("text", "example").mapInArrow(
        count_buckets, "bucket bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )

    raw_counts = totals["raw"].to_numpy()
    target_counts = totals["target"].to_numpy()
    log_ratios = np.zeros(settings.buckets)
    if target_counts.any():
        expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
        ratios = (target_counts + settings.prior_count) / (
            expected_counts + settings.prior_count
        )
        log_ratios[totals["bucket"].to_numpy()] = np.log(
            (1 - settings.smoothing) * ratios + settings.smoothing
        )
    return log_ratios


def hash_ngrams(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram bucket, the bucket of the bigram ending at it, and the token bounds of the texts.

    Tokens are runs of letters and digits, or runs of other symbols. In bigrams, a token that repeats either of the
    previous two is replaced by a sentinel, so that repeating a high-scoring word does not produce a high-scoring text.
    """
    words = WordOffsets.of(texts, TOKEN_BYTE_CLASSES)
    token_hashes = words.hashes()
    positions = ranges(0, np.diff(words.bounds))
    masked_hashes = token_hashes.copy()
    for distance in (2, 1):
        masked_hashes[
            (token_hashes == np.roll(token_hashes, distance)) & (positions >= distance)
        ] = distance
    previous_hashes = np.where(positions > 0, np.roll(masked_hashes, 1), 0)
    return (
        assign_hash_buckets(token_hashes, buckets),
        assign_hash_buckets(combined(previous_hashes, ~masked_hashes), buckets),
        words.bounds,
    )


def _count_ngram_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in split_batches_by_bytes(batches):
        unigrams, bigrams, bounds = hash_ngrams(batch["text"], buckets)
        label_offsets = np.repeat(
            batch["example"].is_valid().to_numpy(zero_copy_only=False) * buckets,
            np.diff(bounds),
        )
        counts += np.bincount(
            np.concatenate([label_offsets + unigrams, label_offsets + bigrams]),
            minlength=2 * buckets,
        )
    other_counts, target_counts = counts.reshape(2, buckets)
    nonempty_buckets = np.flatnonzero(other_counts + target_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": (other_counts + target_counts)[nonempty_buckets],
            "target": target_counts[nonempty_buckets],
        }
    )


def _score(
    batches: Iterator[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        unigrams, bigrams, bounds = hash_ngrams(batch["text"], len(log_ratios))
        token_counts = np.diff(bounds)
        log_ratio_sums = sum_segments(
            log_ratios[unigrams] + log_ratios[bigrams], bounds
        )
        mean_log_ratios = np.divide(
            log_ratio_sums,
            2 * token_counts,
            out=np.full(len(token_counts), -np.inf),
            where=token_counts > 0,
        )
        yield pa.record_batch(
            {
                "member": batch["member"],
                "n_tokens": token_counts,
                "mean_ratio": mean_log_ratios,
            }
        )


def _gumbel_noise(seed: int) -> Column:
    return -log(-log(uniform(lit("resampling"), lit(seed), col("member"))))
