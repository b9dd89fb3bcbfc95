"""Best-fit packing of documents into training sequences (Ding et al., 2024), with conflict constraints.

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of a few thousand, so
each shard is a representative sample of sources and sizes regardless of skew. Shards are packed independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    nvl2,
    struct,
    transform,
    xxhash64,
)

from tonnewise.llm.blocks import Blocks, checkpoint_and_release_shuffles
from tonnewise.llm.corpus import index_range, explode_copies, text_or_empty, word_count
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.picking import first_per_key

DEFAULT_CAPACITY = 2048
PIECES_PER_SHARD = 4096

PACKING_SCHEMA = (
    "doc_id bigint, copy bigint, source string, cluster bigint, start bigint, n_tokens bigint, "
    "bin_id bigint, bin_offset bigint"
)


class OpenBin(NamedTuple):
    """A partially filled bin, ordered by remaining capacity, with bitmaps of the sources and clusters it contains."""

    room: int
    number: int
    sources: int
    clusters: int


def pack_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_sources: int = 4,
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of every row to one bin of at most ``capacity`` tokens.

    A bin contains at most ``max_sources`` distinct sources and at most one piece per duplicate ``cluster``, so that
    a model cannot copy a document from its own context. By default, rows with identical text form a cluster, and
    ``size``, the document's token count, is its word count.

    Returns one row per piece: ``doc_id``, ``copy`` (0-based index among duplicate rows, all of which are packed),
    ``source``, ``cluster`` (hashed), ``start`` and ``n_tokens`` (the token range in the document), ``bin_id`` and
    ``bin_offset``. A document with no tokens, or with a null text or size, produces one row with a null bin. Null is
    treated as a separate source, a null cluster falls back to the text, and ids may be null. Other columns are
    ignored. The result is independent of row order and partitioning. Empty input returns no rows.
    """
    if capacity < 1 or max_sources < 1:
        raise ValueError("capacity and max_sources must be positive")
    text_hash = xxhash64(text_or_empty())
    rows = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        (
            text_hash
            if cluster is None
            else nvl2(cluster, xxhash64(cluster), text_hash)
        ).alias("cluster"),
        greatest(
            (word_count(text_or_empty()) if size is None else size).cast("long"), lit(0)
        ).alias("size"),
    )
    pieces_per_doc = greatest(ceil(col("size") / capacity), lit(1))
    row_counts = checkpoint_and_release_shuffles(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    total_pieces = row_counts.agg(F.sum(col("copies") * pieces_per_doc)).first()[0] or 0
    pieces = (
        explode_copies(row_counts)
        .withColumn("piece", explode(index_range(pieces_per_doc)))
        .selectExpr(
            "doc_id",
            "copy",
            "source",
            "cluster",
            f"piece * {capacity} AS start",
            "size",
        )
        .withColumn("n_tokens", least(col("size") - col("start"), lit(capacity)))
        .drop("size")
    )
    shards = Blocks.exactly(
        pieces, xxhash64(*pieces.columns), total_pieces // shard_pieces + 1
    )
    return shards.each(
        partial(_pack_shard, capacity=capacity, max_sources=max_sources), PACKING_SCHEMA
    )


def fill_sequences(
    packing: DataFrame, tokens: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Build the training sequences for a packing computed with the same ``capacity`` and the sizes of ``tokens``.

    ``tokens`` holds the token ``ids`` of each ``doc_id``, as in a token store. Returns one row per ``bin_id`` with its
    ``ids``, plus the ``doc_ids`` and start ``offsets`` of its pieces for building attention masks. Rows with the same
    id, including null, must be exact duplicates. The query fails if a piece's tokens are missing.
    """
    starts = transform(
        index_range(ceil(F.size("ids") / capacity)), lambda piece: piece * capacity
    )
    token_slices = transform(
        starts,
        lambda start: struct(start, F.slice("ids", (start + 1).cast("int"), capacity)),
    )
    doc_key = struct("doc_id").alias("document")
    pieces = first_per_key(
        tokens.select(doc_key, inline(token_slices).alias("start", "ids")),
        ["document", "start"],
        "ids",
    )
    packed_pieces = join_skewed_lookup(
        packing.where("bin_id IS NOT NULL").select("*", doc_key),
        pieces,
        ["document", "start"],
    )
    validated_ids = "IF(array_size(ids) = n_tokens, ids, raise_error('The tokens do not match the packing')) AS ids"
    bins = packed_pieces.groupBy("bin_id").agg(
        expr(
            f"sort_array(collect_list(struct(bin_offset, doc_id, {validated_ids}))) AS held"
        )
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(held.ids) AS ids",
        "held.doc_id AS doc_ids",
        "held.bin_offset AS offsets",
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_sources: int,
) -> Iterator[tuple[int, int]]:
    """Assign each item, in order, to the best-fitting compatible bin and yield the bin number and offset.

    The search starts at the first bin with enough remaining capacity and scans forward until the source and cluster
    constraints are met. Ties go to the oldest bin, and a new bin is opened only if none is compatible.
    """
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    repeated_clusters = [
        cluster for cluster, count in Counter(clusters).items() if count > 1
    ]
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(repeated_clusters)}
    open_bins: list[OpenBin] = []
    num_bins = 0
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            candidate = open_bins[i]
            if (
                not candidate.clusters & cluster_bit
                and (candidate.sources | source_bit).bit_count() <= max_sources
            ):
                best_bin = open_bins.pop(i)
                break
        else:
            best_bin = OpenBin(capacity, num_bins, 0, 0)
            num_bins += 1
        remaining, bin_number, source_mask, cluster_mask = best_bin
        yield bin_number, capacity - remaining
        if remaining > size:
            insort(
                open_bins,
                OpenBin(
                    remaining - size,
                    bin_number,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )


def _pack_shard(shard: pa.Table, capacity: int, max_sources: int) -> pa.Table:
    """Pack a shard's pieces using best-fit decreasing. The upper 32 bits of each bin id are the shard number."""
    tiebreakers = [
        (name, "ascending") for name in ("cluster", "doc_id", "source", "copy", "start")
    ]
    shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
    is_empty = shard["n_tokens"].to_numpy() == 0
    item_columns = (
        shard.filter(~is_empty)
        .select(["n_tokens", "source", "cluster"])
        .to_pydict()
        .values()
    )
    assignments = np.zeros((shard.num_rows, 2), np.int64)
    assignments[~is_empty] = np.array(
        list(pack_best_fit(*item_columns, capacity, max_sources))
    ).reshape(-1, 2)
    bin_ids = pa.array(
        (shard["block"][0].as_py() << 32) + assignments[:, 0], mask=is_empty
    )
    packed = shard.drop_columns("block").append_column("bin_id", bin_ids)
    return packed.append_column(
        "bin_offset", pa.array(assignments[:, 1], mask=is_empty)
    )
