"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Deduplicate identical sets, then partition them by minimum hash into *cells* of bounded size. Similar sets usually
   share a cell, and a large cluster is salted across many. Each cell is indexed as a prefix tree.
2. Apply prefix and positional filtering: similar sets share one of their first few shingles (Chaudhuri, Ganti and
   Kaushik, 2006), with enough shingles remaining after it in both (Xiao et al., 2008). A cell's sets probe only the
   trees with which they share such a shingle.
3. Each task returns match counts and local connected components, never the matching pairs.
4. The cells of a large cluster are not compared pairwise. Each first probes just one other cell, and the sets this
   connects are never compared again. When matches are counted, this applies only to the sets so close to the
   cluster's common core that they are guaranteed to match each other.
5. An outlier that matches few members of a cluster probes progressively more of its cells until it finds a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
)

from tonnewise.llm.blocks import BLOCK_BYTES, checkpoint_and_release_shuffles
from tonnewise.llm.corpus import MEMBER_KEY_TYPE, member_key
from tonnewise.llm.prefix_tree import PrefixTree
from tonnewise.llm.shingle_sets import DIGEST_COLUMNS, ordered_sets
from tonnewise.operators.components import find_connected_components
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.picking import first_per_key
from tonnewise.operators.tasks import get_shuffle_partitions

# Target number of sets per cell. A cell holds fewer if they have more than LARGE_SET_THRESHOLD shingles.
SETS_PER_CELL = 256
LARGE_SET_THRESHOLD = 1024

# A cluster spanning more cells than this is large. Also the fan-in of the tree used to connect its cells.
FEW_CELLS = 16

# Outliers first probe this many of a cluster's cells. The total probed grows by this factor in each further round.
WIDENING_FACTOR = 4


def find_similar_documents(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_percent: int = 80,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold_percent`` percent.

    A set holds the distinct shingles of ``shingle_size`` words, with ASCII letters lowercased. A shorter text is a
    single shingle. A null text or one without words has an empty set and matches nothing. Shingles are compared by
    58-bit hashes.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component), ``n_links`` (the number of other rows it matches) and ``leader`` (the ``member_key`` of the component's
    first row). Duplicate rows match each other. A row with a null id is included, but is the leader only if all ids in
    its component are null. Other columns are ignored, and empty input returns no rows. Task memory grows with the
    longest text.

    Exact duplicates need no comparisons, and a cluster of near-duplicates that are all close to one text takes linear
    work. Each outlier is compared with the whole cluster to count its matches. With ``count_links=False``, ``n_links``
    is omitted and one match in the cluster is enough: only a set that is close to a cluster but matches almost none of
    its members is still compared with all of them.
    """
    if shingle_size < 1 or not 0 < threshold_percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    sets_df = ordered_sets(docs, shingle_size, threshold_percent, block_bytes)
    search = _SimilaritySearch(threshold_percent, cell_sets, count_links)
    indexable_df = sets_df.where("anchor IS NOT NULL").withColumn(
        "load", ceil(size("tokens") / LARGE_SET_THRESHOLD)
    )
    grouped_by_digest = indexable_df.groupBy(*DIGEST_COLUMNS, "anchor", "load")
    unique_sets_df = grouped_by_digest.agg(
        count("*").alias("copies"), F.min("member").alias("member")
    )
    assignments_df = search.in_cells(
        unique_sets_df.withColumns(
            {"hub": lit(None).cast(MEMBER_KEY_TYPE), "clique": lit(None).cast("long")}
        )
    )
    # Fetch tokens by member to avoid skew: otherwise all duplicates of a common set would shuffle theirs to one task.
    partitioned_df = checkpoint_and_release_shuffles(
        first_per_key(
            indexable_df.select("member", "size", "tokens"), ["member"], "size"
        ).join(assignments_df, "member")
    )
    partitioned_df = search.with_families_connected(partitioned_df)
    matches_df = search.probe(partitioned_df, search.visits(partitioned_df))

    edges_df = matches_df.select("member", "hub").union(
        partitioned_df.where("hub IS NOT NULL").select("member", "hub")
    )
    components_df = (
        partitioned_df.selectExpr(
            *DIGEST_COLUMNS, "member", "coalesce(clique, copies) AS alike"
        )
        .join(
            matches_df.groupBy("member").agg(F.sum("links").alias("links")),
            "member",
            "left",
        )
        .join(find_connected_components(edges_df, "member", "hub"), "member", "left")
        .selectExpr(
            *DIGEST_COLUMNS,
            "coalesce(leader, member) AS leader",
            "coalesce(links, 0) + alike - 1 AS links",
        )
    )
    return join_skewed_lookup(
        sets_df.select("member", "size", *DIGEST_COLUMNS), components_df, DIGEST_COLUMNS
    ).selectExpr(
        "member.doc_id",
        "size AS n_shingles",
        "coalesce(leader, member).doc_id AS component_id",
        *(["coalesce(links, 0) AS n_links"] if count_links else []),
        "coalesce(leader, member) AS leader",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Keep the first row of each component from ``find_similar_documents``, with all its columns.

    Rows with the same id and text are deduplicated, even if they have no words. Ties are broken by the smallest JSON
    serialization of the other columns, so the result does not depend on input order.
    """
    leaders_df = (
        find_similar_documents(docs, shingle_size, threshold_percent, count_links=False)
        .selectExpr("leader AS member")
        .distinct()
    )
    keyed_df = docs.select(member_key().alias("member"), struct("*").alias("row"))
    deduplicated_df = first_per_key(
        keyed_df.withColumn("others", to_json(col("row").dropFields("text"))),
        ["member"],
        "others",
    )
    return deduplicated_df.join(leaders_df, "member", "left_semi").select("row.*")


@dataclass(frozen=True)
class _SimilaritySearch:
    """The stages of the similarity join: partitioning into cells, candidate generation and probing.

    A set's ``hub`` is the leader of the cluster it is known to belong to. With ``count_links``, all sets with the same
    hub match each other, and ``clique`` is the number of input rows they represent.
    """

    percent: int
    cell_sets: int
    count_links: bool

    def in_cells(self, sets_df: DataFrame) -> DataFrame:
        """Salt the sets of each ``anchor`` into ``parts`` cells by total ``load``; add ``part, cell, cell_load``."""
        totals_df = sets_df.groupBy("anchor").agg(F.sum("load").alias("total"))
        cell_counts_df = totals_df.selectExpr(
            "anchor",
            f"ceil(total / {self.cell_sets}) AS parts",
            "total / parts AS cell_load",
        )
        salted_df = join_skewed_lookup(sets_df, cell_counts_df, ["anchor"]).withColumn(
            "part", pmod("high_digest", "parts")
        )
        return salted_df.withColumn("cell", xxhash64("anchor", "part"))

    def with_families_connected(self, partitioned_df: DataFrame) -> DataFrame:
        """Connect the cells of each large cluster along a tree, and reassign large components to dedicated cells.

        An edit can change a near-duplicate's anchor, so root cells are also compared with each other and with the
        cells of small clusters.
        """
        large_clusters_df = partitioned_df.where(f"parts > {FEW_CELLS}")
        if large_clusters_df.isEmpty():
            return partitioned_df
        cells_df = large_clusters_df.selectExpr(
            f"xxhash64(anchor, part DIV {FEW_CELLS}) AS home", "cell", "cell_load"
        )
        cells_df = checkpoint_and_release_shuffles(cells_df.distinct())
        parent_pairs_df = cells_df.join(
            cells_df.selectExpr("cell AS home"), "home", "left_semi"
        )
        neighbor_pairs_df = self.visits(
            partitioned_df.where(f"parts <= {FEW_CELLS} OR part = 0")
        )
        roots_df = cells_df.where("cell = home")
        root_pair_dfs = [
            join_skewed_lookup(
                neighbor_pairs_df, roots_df.select(join_key), [join_key], "left_semi"
            )
            for join_key in ("home", "cell")
        ]
        cell_pairs_df = checkpoint_and_release_shuffles(
            union_all([parent_pairs_df, *root_pair_dfs]).distinct()
        )
        matches_df = self.probe(partitioned_df, cell_pairs_df)

        sets_df = partitioned_df.select(
            *DIGEST_COLUMNS, "member", "copies", "size", "tokens"
        )
        components_df = partitioned_df.drop("tokens").join(
            find_connected_components(matches_df, "member", "hub"), "member", "left"
        )
        components_df = checkpoint_and_release_shuffles(
            components_df.selectExpr(
                *DIGEST_COLUMNS,
                "anchor",
                "load",
                "clique",
                "coalesce(leader, member) AS leader",
            )
        )
        hubs_df = components_df.groupBy("leader").agg(
            expr(f"IF(sum(load) > {self.cell_sets}, leader, NULL) AS hub")
        )
        assigned_df = join_skewed_lookup(components_df, hubs_df, ["leader"])
        if self.count_links:
            cliques_df = self._cliques(
                assigned_df.select(*DIGEST_COLUMNS, "hub")
                .dropna(subset="hub")
                .join(sets_df, DIGEST_COLUMNS)
            )
            assigned_df = checkpoint_and_release_shuffles(
                assigned_df.drop("hub", "clique").join(
                    cliques_df, DIGEST_COLUMNS, "left"
                )
            )
        anchor_expr = "nvl2(hub, xxhash64(hub), anchor) AS anchor"
        repartitioned_df = checkpoint_and_release_shuffles(
            sets_df.join(
                self.in_cells(
                    assigned_df.selectExpr(
                        *DIGEST_COLUMNS, anchor_expr, "load", "hub", "clique"
                    )
                ),
                DIGEST_COLUMNS,
            )
        )
        if self.count_links:
            return repartitioned_df
        return self._with_fringe_tied(
            repartitioned_df,
            _filter_participating_sets(partitioned_df, cell_pairs_df)
            .select("anchor")
            .distinct(),
        )

    def _with_fringe_tied(
        self, partitioned_df: DataFrame, anchors_df: DataFrame
    ) -> DataFrame:
        """Assign a ``hub`` to the unassigned sets of the given anchors that match a cluster. Their cells do not change.

        A set stops at its first match, so one that matches a fixed fraction of a cluster costs the same regardless of
        cluster size. This is only an optimization: the sets left after a round with no new assignments are compared
        with all cells afterwards.
        """
        clustered_df = partitioned_df.where("hub IS NOT NULL")
        max_parts = clustered_df.agg(F.max("parts")).first()[0] or 0
        outliers_df = checkpoint_and_release_shuffles(
            join_skewed_lookup(
                partitioned_df.where("hub IS NULL"), anchors_df, ["anchor"], "left_semi"
            )
        )
        assignment_dfs = []
        start_part = 0
        end_part = WIDENING_FACTOR
        while end_part < max_parts and not outliers_df.isEmpty():
            cluster_slice_df = clustered_df.where(
                f"part >= {start_part} AND part < {end_part}"
            )
            combined_df = checkpoint_and_release_shuffles(
                outliers_df.unionByName(cluster_slice_df)
            )
            cell_pairs_df = checkpoint_and_release_shuffles(
                self.visits(combined_df, across=True).distinct()
            )
            matches_df = self.probe(combined_df, cell_pairs_df).selectExpr(
                "member", "hub AS link"
            )
            matches_df = join_skewed_lookup(
                matches_df, combined_df.select("member", "hub"), ["member"]
            )
            matched_hubs_df = (
                matches_df.groupBy("link")
                .agg(F.min("hub").alias("reached"))
                .dropna(subset="reached")
            )
            assigned_df = join_skewed_lookup(
                matches_df.where("hub IS NULL"), matched_hubs_df, ["link"], "inner"
            )
            assigned_df = checkpoint_and_release_shuffles(
                assigned_df.groupBy("member").agg(F.min("reached").alias("reached"))
            )
            if assigned_df.isEmpty():
                break
            assignment_dfs.append(assigned_df)
            outliers_df = checkpoint_and_release_shuffles(
                _filter_participating_sets(outliers_df, cell_pairs_df).join(
                    assigned_df, "member", "left_anti"
                )
            )
            start_part = end_part
            end_part = end_part * WIDENING_FACTOR
        if not assignment_dfs:
            return partitioned_df
        updated_columns = {
            "hub": coalesce("hub", "reached"),
            "anchor": expr("nvl2(reached, xxhash64(reached), anchor)"),
        }
        return checkpoint_and_release_shuffles(
            partitioned_df.join(union_all(assignment_dfs), "member", "left")
            .withColumns(updated_columns)
            .drop("reached")
        )

    def _cliques(self, sets_df: DataFrame) -> DataFrame:
        """Return the sets of each ``hub`` that are guaranteed to match each other, with their total rows as ``clique``.

        The core is the tokens present in a majority of the sets, so it is less than twice their mean size. Two sets
        containing a and b of its c tokens share at least a + b - c. That guarantees a match if each set contributes
        its half of the required overlap.
        """
        sets_df = checkpoint_and_release_shuffles(sets_df)
        token_counts_df = (
            sets_df.select("hub", explode("tokens").alias("token"))
            .groupBy("hub", "token")
            .count()
        )
        totals_df = sets_df.groupBy("hub").agg(count("*").alias("total"))
        majority_tokens_df = join_skewed_lookup(
            token_counts_df, totals_df, ["hub"]
        ).where("2 * count > total")
        cores_df = majority_tokens_df.groupBy("hub").agg(
            collect_list("token").alias("core")
        )
        core_overlap_expr = "size(array_intersect(tokens, core))"
        is_near_core = f"{100 + self.percent} * (2L * {core_overlap_expr} - size(core)) >= {2 * self.percent} * size"
        near_core_df = checkpoint_and_release_shuffles(
            join_skewed_lookup(sets_df, cores_df, ["hub"], "inner")
            .where(is_near_core)
            .select(*DIGEST_COLUMNS, "hub", "copies")
        )
        return join_skewed_lookup(
            near_core_df,
            near_core_df.groupBy("hub").agg(F.sum("copies").alias("clique")),
            ["hub"],
        ).drop("copies")

    def visits(self, partitioned_df: DataFrame, across: bool = False) -> DataFrame:
        """Pair each probe ``cell`` with every ``home`` cell that may hold a match not yet connected to one of its sets.

        With ``across``, consider only matches between a set that has a hub and one that does not.
        """
        index_df = checkpoint_and_release_shuffles(self._prefix_index(partitioned_df))
        cluster_index_df = index_df.groupBy(
            "token", col("family").alias("other_family")
        ).agg(
            expr(
                "struct(min(least) AS least, max(reach) AS reach, any(family = place.cell) AS loose) AS other"
            )
        )
        cell_index_df = index_df.selectExpr(
            "token", "family AS other_family", "struct(least, reach, place) AS other"
        )
        size_filter = "least <= other.reach AND other.least <= reach"
        # Join at cluster level first, so that cells of the same connected cluster are never paired.
        cross_cluster_df = join_skewed_lookup(
            index_df, cluster_index_df, ["token"], "inner"
        ).where(f"family < other_family AND {size_filter}")
        if across:
            cross_cluster_df = cross_cluster_df.where(
                "(family = place.cell) != other.loose"
            )
        pairs_df = join_skewed_lookup(
            cross_cluster_df.drop("other"),
            cell_index_df,
            ["token", "other_family"],
            "inner",
        ).where(size_filter)
        # Use the cell with the smaller load as the probe side.
        cross_pairs_df = pairs_df.selectExpr(
            "greatest(place, other.place).cell AS home",
            "least(place, other.place) AS place",
        )
        self_pairs_df = index_df.where(
            "family = place.cell AND sets > 1 AND least <= reach"
        ).select("family", "place")
        return cross_pairs_df.union(self_pairs_df).select("home", "place.*")

    def _prefix_index(self, partitioned_df: DataFrame) -> DataFrame:
        """Build an inverted index of prefix tokens, with one row per ``token`` and cell.

        ``sets`` counts the sets with the token in their prefix and ``least`` is their minimum size. ``reach`` is the
        size of the largest set that any of them could match using only the tokens from this one onward.
        """
        # A match shares at least `percent` percent of a set, so it must contain at least one token of this prefix.
        prefix_expr = f"slice(tokens, 1, size(tokens) - int((size * {self.percent} + 99) DIV 100) + 1)"
        metadata_exprs = [
            "nvl2(hub, anchor, cell) AS family",
            "struct(cell_load, cell) AS place",
            "size(tokens) AS listed",
        ]
        postings_df = partitioned_df.selectExpr("*", *metadata_exprs).selectExpr(
            "*", f"posexplode({prefix_expr}) AS (passed, token)"
        )
        max_match_size_expr = f"max((listed - passed) * {100 + self.percent}L DIV {self.percent} - size) AS reach"
        aggregations = map(
            expr, ["min(size) AS least", max_match_size_expr, "count(*) AS sets"]
        )
        return postings_df.groupBy("token", "family", "place").agg(*aggregations)

    def probe(self, partitioned_df: DataFrame, cell_pairs_df: DataFrame) -> DataFrame:
        """Compare cell pairs in tasks of one ``stored`` cell and one ``batch``: a probe cell or several small ones."""
        cell_pairs_df = checkpoint_and_release_shuffles(cell_pairs_df.distinct())
        is_small_cell = f"4 * cell_load <= {self.cell_sets}"
        batch_counts_df = (
            cell_pairs_df.where(is_small_cell)
            .groupBy("home")
            .agg(expr(f"ceil(sum(cell_load) / {self.cell_sets}) AS n"))
        )
        batched_df = join_skewed_lookup(
            cell_pairs_df, batch_counts_df, ["home"]
        ).selectExpr("*", f"IF({is_small_cell}, pmod(cell, n), cell) AS batch")
        roles_expr = "stack(2, cell, false, home, true) AS (cell, stored)"
        routes_df = checkpoint_and_release_shuffles(
            batched_df.selectExpr("home", "batch", roles_expr).distinct()
        )

        # Salt hot cells to replicate them in two stages, so that no single task produces all the copies.
        salt_counts_df = broadcast_if_small(
            routes_df.groupBy("cell")
            .agg(expr("floor(sqrt(count(*))) AS lanes"))
            .where("lanes > 3")
        )
        replicated_df = join_skewed_lookup(
            partitioned_df, salt_counts_df, ["cell"]
        ).selectExpr("*", "explode(sequence(0, nvl(lanes, 1) - 1)) AS lane")
        routes_df = join_skewed_lookup(routes_df, salt_counts_df, ["cell"]).selectExpr(
            "*", "pmod(hash(home, batch), nvl(lanes, 1)) AS lane"
        )
        return checkpoint_and_release_shuffles(
            replicated_df.join(routes_df, ["cell", "lane"])
            .select(
                "home", "batch", "stored", "cell", "member", "copies", "size", "tokens"
            )
            .repartitionByRange(get_shuffle_partitions(partitioned_df), "home", "batch")
            .groupBy("home", "batch")
            .applyInArrow(
                lambda group: _probe_prefix_tree(group, self.percent),
                f"member {MEMBER_KEY_TYPE}, links bigint, hub {MEMBER_KEY_TYPE}",
            )
        )


def _filter_participating_sets(
    partitioned_df: DataFrame, cell_pairs_df: DataFrame
) -> DataFrame:
    """Return the sets whose cell appears on either side of a cell pair."""
    return join_skewed_lookup(
        partitioned_df,
        cell_pairs_df.selectExpr("explode(array(home, cell)) AS cell").distinct(),
        ["cell"],
        "left_semi",
    )


def _probe_prefix_tree(group: pa.Table, threshold_percent: int) -> pa.Table:
    """Probe one cell's prefix tree with a batch of sets. Return each matched set's match count and component ``hub``."""
    indexed_sets = group.filter(group["stored"])
    external_probes = group.filter(pc.not_equal(group["cell"], group["home"]))
    # If the home cell probes its own tree, its sets come first, in the order they were indexed.
    num_self_probes = group.num_rows - indexed_sets.num_rows - external_probes.num_rows
    probes = pa.concat_tables([indexed_sets.slice(0, num_self_probes), external_probes])
    tree = PrefixTree(_get_token_arrays(indexed_sets), indexed_sets["size"].to_numpy())
    chunks = [
        probes.slice(start, SETS_PER_CELL)
        for start in range(0, probes.num_rows, SETS_PER_CELL)
    ]
    links = np.hstack(
        [
            tree.similar(
                _get_token_arrays(chunk), chunk["size"].to_numpy(), threshold_percent
            )
            for chunk in chunks
        ]
    )

    # Exclude self-matches. Matches within the home cell are counted on the probe side only, to avoid double counting.
    np.fill_diagonal(links[:, :num_self_probes], False)
    match_counts = np.concatenate(
        [
            links[:, num_self_probes:] @ external_probes["copies"].to_numpy(),
            indexed_sets["copies"].to_numpy() @ links,
        ]
    )
    component_labels = _find_connected_components(links)
    is_matched = np.isin(component_labels, component_labels[match_counts > 0])
    members = pa.concat_tables([indexed_sets, probes])["member"]
    return pa.table(
        {
            "member": members,
            "links": match_counts,
            "hub": members.take(component_labels),
        }
    ).filter(is_matched)


def _get_token_arrays(sets: pa.Table) -> list[np.ndarray]:
    return [tokens.values.to_numpy() for tokens in sets["tokens"]]


def _find_connected_components(links: np.ndarray) -> np.ndarray:
    """Label each node of a bipartite graph (rows, then columns) with the smallest node index in its component."""
    rows, columns = np.nonzero(links)
    columns += len(links)
    labels = np.arange(sum(links.shape))
    while (is_unmerged := labels[rows] != labels[columns]).any():
        rows = rows[is_unmerged]
        columns = columns[is_unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[rows], labels[columns]),
            np.minimum(labels[rows], labels[columns]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
