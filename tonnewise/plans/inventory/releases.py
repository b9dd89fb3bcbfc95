"""Incremental upserts, version history and comparisons for inventory editions and corrections."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64

from tonnewise.functions.instants import utc_quarter
from tonnewise.operators.frames import union_all
from tonnewise.operators.ordered import SlicedGroups, split_off_large_groups
from tonnewise.operators.tasks import ROWS_PER_TASK
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    HAS_LEVEL,
    IS_SUBTOTAL,
    LEVEL_SQL,
    PLACE_KEYS,
    SERIES_KEYS,
    VERSION_COLUMNS,
    InventoryYears,
    get_tonnes_columns,
    current_rows,
    read_inventory,
    unpivot_tonnes,
)
from tonnewise.settings import MUNICIPAL
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import resolve_output_folder, scratch_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import read_table

# 2^14 registers give a standard error of 0.8 percent in 8 KiB.
SKETCH_LOG_SIZE = 14


class Delivery(NamedTuple):
    """Summary of the rows received in one quarter. The row count and digest detect changes since the last merge."""

    quarter: str
    row_count: int
    digest: str


def merge_deliveries(
    inventory: DataFrame, store: KeyedTable, before: str | None = None
) -> None:
    """Upsert new quarterly deliveries into ``store`` in chronological order, with one commit per delivery.

    If a delivery has grown since it was merged, as the current quarter's does, it is reprocessed along with all later
    deliveries, without double counting. This requires their source rows; ``ValueError`` is raised if any are missing.

    Args:
        inventory: received rows with parsed tonnes columns.
        store: the target table, keyed by series, with ``replacements`` and ``stale_offers`` counters.
        before: an exclusive upper bound such as ``2026Q3``; this quarter and later ones are left for a later run.
    """
    received = inventory.withColumn("delivery", utc_quarter("received_at"))
    # Safe to collect: there is only one summary row per quarter.
    summaries = (
        received.groupBy("delivery")
        .agg(count("*"), F.hex(bit_xor(xxhash64("row_id"))))
        .collect()
    )
    incoming = sorted(
        Delivery(*row) for row in summaries if before is None or row.delivery < before
    )
    merged = _get_merged_deliveries(store)
    start_quarter = min(
        (delivery.quarter for delivery in incoming if delivery not in merged.values()),
        default=None,
    )
    if start_quarter is None:
        if not store.exists():
            store.upsert(
                _compute_delivery_states(received.limit(0), None).drop("delivery")
            )
        return

    pending = [delivery for delivery in incoming if delivery.quarter >= start_quarter]
    row_counts = {delivery.quarter: delivery.row_count for delivery in pending}
    for quarter, row_count, _ in merged.values():
        if quarter >= start_quarter and row_counts.get(quarter, 0) < row_count:
            raise ValueError(
                f"{start_quarter} has changed, but {quarter} cannot be merged anew: some of its rows are missing"
            )
    pending_rows = received.where(
        col("delivery").between(start_quarter, pending[-1].quarter)
    )
    prior_labels = [
        label for label, delivery in merged.items() if delivery.quarter < start_quarter
    ]
    existing = (
        store.read(matching=pending_rows.select(*SERIES_KEYS), only=prior_labels)
        if prior_labels
        else None
    )
    with scratch_folder(store.spark) as staging_dir:
        staged = write_table(
            _compute_delivery_states(pending_rows, existing),
            staging_dir,
            partition_by=["delivery"],
        )
        for delivery in pending:
            label = "-".join(map(str, [*delivery, len(store.applied())]))
            store.upsert(
                staged.where(col("delivery") == delivery.quarter).drop("delivery"),
                label,
            )


def _get_merged_deliveries(store: KeyedTable) -> dict[str, Delivery]:
    """Return the active deliveries by commit label. Reprocessing a quarter invalidates all later deliveries."""
    merged: dict[str, Delivery] = {}
    for label in filter(None, store.applied()):
        quarter, row_count, digest, _ = label.split("-")
        merged = {
            prior_label: delivery
            for prior_label, delivery in merged.items()
            if delivery.quarter < quarter
        }
        merged[label] = Delivery(quarter, int(row_count), digest)
    return merged


def _compute_delivery_states(
    received: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Compute each incoming series' state after each delivery in a single pass, so the store is read only once."""
    columns = [*VERSION_COLUMNS, "edition", *get_tonnes_columns(received)]
    updates = current_rows(received, ("delivery", *SERIES_KEYS))
    candidates = updates.selectExpr(
        *SERIES_KEYS, *columns, "0L AS replacements", "0L AS stale_offers", "delivery"
    )
    if existing is not None:
        candidates = candidates.unionByName(
            existing.selectExpr("*", "'' AS delivery"), allowMissingColumns=True
        )
    update_sql = (
        f"struct({', '.join(columns)}, replacements, stale_offers, delivery) AS offer"
    )
    series = candidates.groupBy(*SERIES_KEYS).agg(
        expr(
            f"sort_array(collect_list(struct(delivery, {update_sql}))).offer AS offers"
        )
    )
    # The structs in `offers` compare by version first, so their running maximum (`held`) is the current row after
    # each update. After the first, an update is a replacement if it changes the current row, and stale otherwise.
    running_max = series.selectExpr(
        "*",
        "transform(offers, (offer, i) -> array_max(slice(offers, 1, i + 1))) AS held",
    )
    states = running_max.selectExpr(
        "*", "explode(sequence(0, size(offers) - 1)) AS step"
    ).selectExpr(
        "*", "size(array_distinct(slice(held.row_id, 1, step + 1))) - 1 AS replaced"
    )
    return states.selectExpr(
        *SERIES_KEYS,
        *[f"held[step].{column} AS {column}" for column in columns],
        "offers[0].replacements + replaced AS replacements",
        "offers[0].stale_offers + step - replaced AS stale_offers",
        "offers[step].delivery AS delivery",
    ).where("delivery != ''")


def inventory_release_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Upsert quarterly deliveries into the stored inventory. Late-arriving older rows never overwrite newer ones.

    A rerun with the same ``output`` resumes after the last committed delivery that has not changed.
    """
    store = KeyedTable(
        spark, resolve_output_folder(spark, output, "inventory"), SERIES_KEYS[::-1]
    )
    merge_deliveries(read_inventory(spark, data_dir), store, before)
    snapshot = store.read()
    years = InventoryYears.of(snapshot)
    latest_tonnes_sql = f"{years.tonnes()} AS tonnes_{years.last}"
    return snapshot.selectExpr(
        *SERIES_KEYS,
        "row_id",
        "edition",
        "published_at",
        latest_tonnes_sql,
        "replacements",
        "stale_offers",
    )


def build_version_history(
    inventory: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build SCD Type 2 validity intervals per series. A publication starts a new version if it changes any value.

    Most series need a single shuffle. Skewed series with more than ``rows_per_task`` rows are split into time slices.
    """
    keys = SERIES_KEYS[::-1]
    figures_sql = f"struct({', '.join(get_tonnes_columns(inventory))}) AS figures"
    publications = inventory.selectExpr(
        *SERIES_KEYS, *VERSION_COLUMNS, "edition", figures_sql
    )
    small_groups, large_groups = split_off_large_groups(
        publications, keys, rows_per_task
    )
    groups = [
        SlicedGroups(
            _deduplicate_publications(small_groups.repartition(*keys)),
            keys,
            ["published_at"],
        )
    ]
    if large_groups is not None:
        groups.append(
            SlicedGroups.of(
                _deduplicate_publications(large_groups), keys, ["published_at"]
            )
        )
    return union_all(map(_versions, groups))


def _deduplicate_publications(df: DataFrame) -> DataFrame:
    return current_rows(df, ("published_at", *SERIES_KEYS))


def _versions(publications: SlicedGroups) -> DataFrame:
    versions = (
        publications.with_previous("figures", "earlier_figures")
        .where("figures IS DISTINCT FROM earlier_figures")
        .with_running_sums(version_no="1")
        .with_next("published_at", "valid_to")
    )
    return versions.rows.selectExpr(
        *SERIES_KEYS,
        "int(version_no) AS version_no",
        "row_id",
        "edition",
        "published_at AS valid_from",
        "valid_to",
        "figures.*",
    )


def inventory_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Write every version of every series with its values, so that any past publication can be reproduced."""
    history = build_version_history(read_inventory(spark, data_dir), rows_per_task)
    return write_table(
        history, resolve_output_folder(spark, output, "inventory_history")
    ).drop(*get_tonnes_columns(history))


def edition_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the revisions between consecutive editions by level, sector and year."""
    subtotals = read_inventory(spark, data_dir).where(f"{IS_SUBTOTAL} AND {HAS_LEVEL}")
    editions = current_rows(subtotals, ("edition", "sector", *PLACE_KEYS))
    # Each series has one row per yearly edition here, which bounds the window partition size.
    edition_pairs = editions.selectExpr(
        "*",
        f"""lag(struct(edition, {", ".join(get_tonnes_columns(subtotals))}))
            OVER (PARTITION BY municipality, region, sector ORDER BY edition) AS older""",
    ).where("older.edition + 1 = edition")
    deltas = edition_pairs.withColumns(
        {
            column: expr(f"{column} - older.{column}")
            for column in get_tonnes_columns(subtotals)
        }
    )
    return (
        unpivot_tonnes(deltas, "edition", LEVEL_SQL, "sector")
        .where("tonnes IS NOT NULL")
        .groupBy("edition", "level", "sector", "year")
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(tonnes != 0) AS revised"),
            expr("sum(tonnes) AS net_change"),
            expr("sum(abs(tonnes)) AS absolute_change"),
            expr("max(abs(tonnes)) AS largest_change"),
        )
    )


def build_coverage_sketches(cube: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of municipality names per sector and edition."""
    return (
        cube.where(LEVEL_FILTERS[MUNICIPAL])
        .groupBy("sector", "edition")
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"hll_sketch_agg(xxhash64(municipality), {SKETCH_LOG_SIZE}) AS sketch"
            ),
        )
    )


def merge_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches, possibly from several runs, into distinct count estimates per edition and for ``all`` editions."""
    scoped = sketches.selectExpr("*", "explode(array(string(edition), 'all')) AS scope")
    return scoped.groupBy("sector", "scope").agg(
        expr("sum(row_count) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS municipalities"),
    )


def edition_coverage_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct municipalities per edition and sector, and write the sketches for reuse."""
    sketches = build_coverage_sketches(read_table(spark, data_dir, "emission_cube"))
    return merge_coverage_sketches(
        write_table(sketches, resolve_output_folder(spark, output, "edition_coverage"))
    )
