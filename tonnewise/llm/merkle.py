"""A Merkle manifest that commits to a dataset with a single root digest and provides inclusion proofs for its rows.

The rows of each language are the leaves of a Merkle tree. The roots of those trees, the *subroots*, are the leaves
of a top-level tree. Each tree is stored as a postorder log and built in tiers. An aligned *block* of leaves maps to
a contiguous range of the log, so each block is built independently, and the block roots feed the next tier.

A node's position is determined by the sizes of the preceding subtrees, so the log stores no pointers: the siblings
needed for a proof are looked up by their computed positions.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
)

from tonnewise.llm.blocks import checkpoint_and_release_shuffles
from tonnewise.llm.corpus import explode_copies
from tonnewise.llm.postorder import TreeShape
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.ordered import SlicedGroups
from tonnewise.operators.tasks import get_shuffle_partitions
from tonnewise.sources.datasets import save_version
from tonnewise.sources.folders import read_json, write_json

HEAD_FILE = "_HEAD.json"

# Id of the top-level tree built over the subroots. Per-group trees are numbered from 0 in group order.
TOP_TREE_ID = -1

BLOCK_KEY = ["tree", "block"]
LOG_SCHEMA = """tree bigint, size bigint, block bigint, position bigint, level bigint, index bigint, digest string,
         doc_id bigint"""
NODE_REQUEST_SCHEMA = "tree bigint, block bigint, held_in bigint, position bigint"
PROOF_SCHEMA = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)


@dataclass(frozen=True)
class HashScheme:
    """Hashing configuration. Digests are lowercase hex SHA-256; a parent hashes its children's concatenated digests.

    Attributes:
        fields: columns included in the leaf digest.
        group: grouping column; one tree is built per distinct value.
        fan_out: maximum number of children per node.
        block_levels: number of levels built per block, which bounds task memory. Does not affect any digest.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if (
            self.fan_out < 2
            or self.block_levels < 1
            or not {"doc_id", self.group} <= set(self.fields)
        ):
            raise ValueError(
                "fan_out must be at least 2, block_levels positive, and doc_id and the group fields"
            )

    def leaf(self) -> Column:
        """Return a row's leaf digest, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        values = [col(field).cast("string") for field in self.fields]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*encoded), 256)

    def block(self) -> Column:
        """Return a node's block id, computed from its ``index``."""
        return expr(f"index DIV {self.fan_out**self.block_levels}")


DEFAULT_HASH_SCHEME = HashScheme()


def write_manifest(
    docs: DataFrame, folder: str, scheme: HashScheme = DEFAULT_HASH_SCHEME
) -> "Manifest":
    """Hash all rows and write the log to ``folder``, replacing any existing manifest only once the write completes.

    Leaves are sorted by ``doc_id`` and trees by the UTF-8 bytes of their group, nulls first in both cases. Ties on id
    are broken by digest, and each duplicate row gets its own leaf. Null and empty fields hash differently, texts are
    hashed in full, and other columns are ignored. The manifest of an empty table has no root.
    """
    spark, log_paths = docs.sparkSession, []

    def write_trees(nodes: DataFrame, max_tree_size: int) -> DataFrame:
        """Write the trees over the given leaves, one tier at a time, and return their roots."""
        first_part = len(log_paths)
        for level in range(
            0,
            max(TreeShape(max_tree_size, scheme.fan_out).height, 1),
            scheme.block_levels,
        ):
            tier = _build_tier(nodes, level, scheme)
            log_paths.append(
                save_version(spark, tier.write.format("parquet"), f"{folder}/log")
            )
            reader = spark.read.schema(tier.schema)
            nodes = reader.parquet(log_paths[-1]).where(
                f"level = {level + scheme.block_levels} AND NOT is_root"
            )
        return reader.parquet(*log_paths[first_part:]).where("is_root")

    leaves, num_trees, max_tree_size = _build_indexed_leaves(docs, scheme)
    subroots = write_trees(leaves, max_tree_size).selectExpr(
        f"{TOP_TREE_ID}L AS tree", f"{num_trees}L AS size", "tree AS index", "digest"
    )
    root = (
        write_trees(subroots.selectExpr("*", "bigint(NULL) AS doc_id"), num_trees)
        .agg(F.max("digest"))
        .first()[0]
    )
    relative_paths = [path.removeprefix(f"{folder}/") for path in log_paths]
    write_json(
        spark,
        f"{folder}/{HEAD_FILE}",
        {
            "root": root,
            "trees": num_trees,
            "scheme": asdict(scheme),
            "log": relative_paths,
        },
    )
    return Manifest.read(spark, folder)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest: its ``root`` digest, the number of per-group ``trees``, and the ``log`` of all nodes."""

    root: str | None
    trees: int
    scheme: HashScheme
    log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, root: str | None = None) -> Self:
        """Read the latest committed manifest in ``folder``, validating it against a trusted ``root`` if given."""
        head = read_json(spark, f"{folder}/{HEAD_FILE}")
        if head is None:
            raise FileNotFoundError(f"no finished manifest in {folder}")
        if root not in (None, head["root"]):
            raise ValueError(
                f"the manifest in {folder} has the root {head['root']}, not {root}"
            )
        scheme = HashScheme(
            **head["scheme"] | {"fields": tuple(head["scheme"]["fields"])}
        )
        log = spark.read.schema(LOG_SCHEMA).parquet(
            *[f"{folder}/{path}" for path in head["log"]]
        )
        return cls(head["root"], head["trees"], scheme, log)

    def entries(self) -> DataFrame:
        """Return one row per leaf: ``doc_id``, the ``leaf`` digest, its ``tree``, the tree ``size`` and ``index``."""
        leaves = self.log.where(f"level = 0 AND tree != {TOP_TREE_ID}")
        return leaves.selectExpr("doc_id", "digest AS leaf", "tree", "size", "index")

    def with_proofs(self, entries: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to a subset of the ``entries``, preserving any extra columns.

        A proof has one step per level from leaf to root, containing the concatenated digests of the siblings
        ``before`` and ``after`` the node. Proofs are assembled per block and are never shuffled.
        """
        block_entries = entries.withColumn("block", self.scheme.block())
        blocks = broadcast_if_small(block_entries.select(*BLOCK_KEY, "size").distinct())
        block_nodes = join_skewed_lookup(
            self.log.where(col("level") < self.scheme.block_levels),
            blocks,
            BLOCK_KEY,
            "left_semi",
        )
        node_requests = blocks.mapInArrow(
            partial(_find_external_proof_positions, self.scheme, self.trees),
            NODE_REQUEST_SCHEMA,
        )
        node_columns = ["tree AS held_in", "position", "digest"]
        upper_nodes = self.log.where(
            f"level >= {self.scheme.block_levels} OR tree = {TOP_TREE_ID}"
        ).selectExpr(*node_columns)
        external_nodes = join_skewed_lookup(
            node_requests, broadcast_if_small(upper_nodes), ["held_in", "position"]
        )
        nodes = external_nodes.unionByName(
            block_nodes.selectExpr(*BLOCK_KEY, *node_columns)
        )
        cogrouped = _group_by_block(block_entries).cogroup(_group_by_block(nodes))
        build_proofs = partial(_build_block_proofs, self.scheme, self.trees)
        return cogrouped.applyInArrow(
            build_proofs, f"{entries.schema.toDDL()}, {PROOF_SCHEMA}"
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a dataset against the manifest. It passes in full only if rows and duplicate counts both match.

        Returns each entry with its proof, ``found_leaf`` (the digest of the current row with that id), the
        ``folded_root`` recomputed from it, and ``verified``, which compares that to the manifest's ``root`` rather than
        trusting the log. A missing row has a null ``found_leaf``. A row that matches no entry is reported once for all
        its copies, with only ``doc_id`` and ``found_leaf``. Neither is verified. For duplicate or null ids, entries are
        matched to rows with the same digest first, and any remaining entries to the surplus row with the lowest digest.
        """
        key = expr("struct(bigint(doc_id) AS doc_id) AS key")
        entries = self.entries()
        actual_leaves = docs.select(key, self.scheme.leaf().alias("leaf"))
        count_aggs = map(
            expr,
            [
                "count_if(index IS NULL) AS present",
                "count(index) AS listed",
                "min(index) AS first",
            ],
        )
        leaf_counts = (
            entries.select(key, "leaf", "index")
            .unionByName(actual_leaves, True)
            .groupBy("key", "leaf")
            .agg(*count_aggs)
        )
        mismatches = checkpoint_and_release_shuffles(
            leaf_counts.where("present != listed")
        )
        fallback_aggs = map(
            expr,
            [
                "min(leaf) FILTER (WHERE present > listed) AS stand_in",
                "any(present < listed) AS asked",
            ],
        )
        fallback_leaves = broadcast_if_small(
            mismatches.groupBy("key").agg(*fallback_aggs).where("asked").drop("asked")
        )
        with_fallbacks = join_skewed_lookup(mismatches, fallback_leaves, ["key"])
        # Identical leaves are adjacent in the same tree, so the index identifies the entries with no matching row.
        missing = with_fallbacks.where("present < listed").selectExpr(
            "leaf", "first + present AS gone_from", "stand_in"
        )
        found_leaf_expr = "IF(index >= gone_from, stand_in, leaf) AS found_leaf"
        audit_rows = join_skewed_lookup(
            entries, broadcast_if_small(missing), ["leaf"]
        ).selectExpr(*entries.columns, found_leaf_expr)
        unmatched = with_fallbacks.where("present > listed AND NOT leaf <=> stand_in")
        audit_rows = checkpoint_and_release_shuffles(
            audit_rows.unionByName(
                unmatched.selectExpr("key.doc_id", "leaf AS found_leaf"), True
            )
        )
        proofs = self.with_proofs(audit_rows.where("leaf IS NOT NULL")).unionByName(
            audit_rows.where("leaf IS NULL"), True
        )
        rows = proofs.withColumn("folded_root", folded_root("found_leaf", "proof"))
        return rows.withColumn(
            "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
        )


def _build_indexed_leaves(
    docs: DataFrame, scheme: HashScheme
) -> tuple[DataFrame, int, int]:
    """Return the leaves (``tree, size, index, digest, doc_id``), the number of trees and the largest tree size."""
    group_key = coalesce(concat(lit(":"), col(scheme.group).cast("string")), lit("-"))
    rows = docs.select(
        group_key.alias("group"),
        col("doc_id").cast("long"),
        scheme.leaf().alias("digest"),
    )
    slices = SlicedGroups.of(
        rows.groupBy(*rows.columns).agg(count("*").alias("copies")),
        ["group"],
        ["doc_id", "digest"],
    )
    group_sizes = slices.rows.groupBy("group").agg(
        F.sum("copies").alias("size"), lit(0).alias("manifest")
    )
    groups = SlicedGroups.of(group_sizes, ["manifest"], ["group"])
    num_trees, max_tree_size = groups.rows.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    tree_ids = broadcast_if_small(
        groups.with_running_sums(place="1").rows.selectExpr(
            "group", "place - 1 AS tree", "size"
        )
    )
    leaves = explode_copies(
        join_skewed_lookup(
            slices.with_running_sums(end="copies").rows, tree_ids, ["group"]
        )
    )
    return (
        leaves.selectExpr(
            "tree", "size", "end - copies + copy AS index", "digest", "doc_id"
        ),
        num_trees,
        max_tree_size,
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group rows by block, assigning each tree's blocks to partitions round-robin to balance the load."""
    with_partition_id = df.withColumn(
        "turn",
        pmod(F.hash("tree") + col("block"), lit(get_shuffle_partitions(df))).cast(
            "int"
        ),
    )
    return with_partition_id.repartitionById(
        get_shuffle_partitions(df), "turn"
    ).groupBy("turn", *BLOCK_KEY)


def _build_tier(nodes: DataFrame, level: int, scheme: HashScheme) -> DataFrame:
    """Build the log rows of one tier from all nodes at ``level``."""
    grouped = _group_by_block(nodes.withColumn("block", scheme.block()))
    return grouped.applyInArrow(
        lambda block: _build_block_log(scheme, level, block),
        f"{LOG_SCHEMA}, is_root boolean",
    )


def _build_block_log(scheme: HashScheme, level: int, block: pa.Table) -> pa.Table:
    """Build the log rows for one block of nodes at ``level``. Input nodes are included only if they are leaves."""
    columns = block.sort_by("index").to_pydict()
    shape = TreeShape(columns["size"][0], scheme.fan_out)
    doc_ids = dict(zip(columns["index"], columns["doc_id"]))
    log_nodes = shape.appended(
        zip(columns["index"], columns["digest"]), level, level + scheme.block_levels
    )
    levels, indexes, digests = zip(
        *[node for node in log_nodes if level == 0 or node[0] > level]
    )
    return pa.table(
        {
            **{
                name: pa.repeat(columns[name][0], len(levels))
                for name in ("tree", "size", "block")
            },
            "position": list(map(shape.position, levels, indexes)),
            "level": levels,
            "index": indexes,
            "digest": digests,
            "doc_id": pa.array(
                [
                    None if node_level else doc_ids[index]
                    for node_level, index in zip(levels, indexes)
                ],
                pa.int64(),
            ),
            "is_root": np.equal(levels, shape.height),
        }
    )


def _find_external_proof_positions(
    scheme: HashScheme, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the log positions outside each block that its proofs need, with their tree ids as ``held_in``."""
    top_shape = TreeShape(trees, scheme.fan_out)
    for batch in batches:
        node_requests = []
        for tree, block, size in zip(*batch.to_pydict().values()):
            node_requests.append((tree, block, TOP_TREE_ID, top_shape.root_position))
            block_root = (
                tree,
                TreeShape(size, scheme.fan_out),
                scheme.block_levels,
                block,
            )
            for node_tree, shape, *node in (
                block_root,
                (TOP_TREE_ID, top_shape, 0, tree),
            ):
                for level, index in shape.ancestry(*node):
                    sibling_positions = shape.run_positions(
                        level, index // scheme.fan_out
                    )
                    node_requests += [
                        (tree, block, node_tree, position)
                        for position in sibling_positions
                    ]
        yield pa.record_batch(
            list(zip(*node_requests)), ["tree", "block", "held_in", "position"]
        )


def _build_block_proofs(
    scheme: HashScheme, trees: int, entries: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Build inclusion proofs for one block's entries from its own log range and the external nodes fetched for it."""
    tree = entries["tree"][0].as_py()
    shapes = {
        tree: TreeShape(entries["size"][0].as_py(), scheme.fan_out),
        TOP_TREE_ID: TreeShape(trees, scheme.fan_out),
    }
    columns = nodes.select(["held_in", "position", "digest"]).to_pydict()
    log = dict(zip(zip(columns["held_in"], columns["position"]), columns["digest"]))

    @cache
    def get_sibling_digests(node_tree: int, level: int, parent_index: int) -> list[str]:
        return [
            log[node_tree, position]
            for position in shapes[node_tree].run_positions(level, parent_index)
        ]

    @cache
    def build_proof(node_tree: int, level: int, index: int) -> list[tuple[str, str]]:
        if level == shapes[node_tree].height:
            return [] if node_tree == TOP_TREE_ID else build_proof(TOP_TREE_ID, 0, tree)
        parent_index, offset = divmod(index, scheme.fan_out)
        digests = get_sibling_digests(node_tree, level, parent_index)
        return [
            ("".join(digests[:offset]), "".join(digests[offset + 1 :])),
            *build_proof(node_tree, level + 1, parent_index),
        ]

    proof_type = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
    proofs = [build_proof(tree, 0, index) for index in entries["index"].to_pylist()]
    # The recursive cache is in a reference cycle and would outlive this call, and Arrow's pool retains freed memory.
    build_proof.cache_clear()
    pa.default_memory_pool().release_unused()
    proof_columns = {
        "subroot": pa.repeat(
            log[TOP_TREE_ID, shapes[TOP_TREE_ID].position(0, tree)], entries.num_rows
        ),
        "root": pa.repeat(
            log[TOP_TREE_ID, shapes[TOP_TREE_ID].root_position], entries.num_rows
        ),
        "proof": pa.array(proofs, proof_type, memory_pool=pa.system_memory_pool()),
    }
    return pa.table(
        {
            name: entries[name]
            for name in entries.column_names
            if name not in ("block", "turn")
        }
        | proof_columns
    )
