"""Tests for skew handling: duplicates of a row are spread across blocks and tasks."""

from pyspark.sql.functions import spark_partition_id, xxhash64

from tonnewise.llm.blocks import Blocks
from tonnewise.llm.corpus import explode_copies
from tonnewise.llm.jaccard_join import find_similar_documents
from tonnewise.llm.substring_dedup import remove_repeated_passages
from tonnewise.llm.suffix_dedup import remove_repeated_bytes


def test_skewed_rows_are_distributed_evenly_across_blocks(spark):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'the same' WHEN 1 THEN string(id) END AS text"
    )
    blocks, total_bytes = Blocks.of_documents(df, xxhash64("text"), block_bytes=5000)
    counts = [row["count"] for row in blocks.rows.groupBy("block").count().collect()]
    assert (
        sum(counts) == 9000
        and len(counts) >= total_bytes / 5000
        and max(counts) < 2 * min(counts)
    )


def test_detects_duplicates_across_blocks(documents):
    docs = documents([(1, " ".join(map(str, range(100))))] * 40 + [(2, "another text")])
    link_counts_df = find_similar_documents(docs, block_bytes=2000).select(
        "doc_id", "n_links"
    )
    assert sorted(link_counts_df.collect()) == [(1, 39)] * 40 + [(2, 0)]
    assert (
        "".join(
            row.text
            for row in remove_repeated_passages(docs, block_bytes=2000).collect()
        )
        == "another text"
    )
    assert (
        b"".join(
            row.kept for row in remove_repeated_bytes(docs, block_bytes=2000).collect()
        )
        == b"another text"
    )


def test_explode_copies_splits_hot_row_across_tasks(frame):
    copies_df = explode_copies(
        frame("name string, copies bigint", [("hot", 95), ("one", 1)]), rows_per_task=10
    )
    rows = copies_df.select("name", "copy", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        *[("hot", copy) for copy in range(95)],
        ("one", 0),
    ]
    assert len({row[2] for row in rows}) > 2
