"""Properties of the physical plans that the jobs rely on at scale."""

import re
from collections import Counter

import pytest

from tests.jobs import JOBS
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples
from tonnewise.operators import joins
from tonnewise.operators.joins import filter_by_keys, join_skewed_lookup
from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.plans.indicators.municipal import municipal_facts
from tonnewise.plans.inventory.cube import read_inventory, collect_region_members
from tonnewise.plans.registry.hierarchy import Registry


def build_municipal_facts(spark, data_dir):
    return municipal_facts(
        spark, data_dir, read_inventory(spark, data_dir), Registry.read(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job", ["municipal_outlook", "trend_fit", "resolve_emblem", "source_join_coverage"]
)
def test_core_jobs_avoid_python_udfs_and_non_equi_joins(spark, odd_data, job):
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop",
        get_executed_plan(JOBS[job](spark, odd_data)),
    )


def test_outlook_scans_inventory_once_with_predicate_pushdown(
    spark, odd_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(JOBS["municipal_outlook"](spark, odd_data))
    (scan,) = [line for line in plan.splitlines() if "emission_cube" in line]
    assert "EqualTo(sector,Alla)" in scan and "EqualTo(subsector,Alla)" in scan
    assert "y2015" in scan and "y2010" not in scan and "received_at" not in scan


def test_municipal_sources_are_scanned_once_and_combined_in_one_shuffle(
    spark, odd_data, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    plan = get_executed_plan(build_municipal_facts(spark, odd_data))
    scan_counts = Counter(re.findall(r"(\w+)\.parquet\]", plan))
    # The registry is scanned twice because it self-joins municipal rows to regional rows.
    assert (
        scan_counts.pop("territory_codes") == 2
        and len(scan_counts) == 8
        and set(scan_counts.values()) == {1}
    )
    # Three of the shuffles build the registry and one repartitions the charger CSV lines.
    assert (plan.count("Exchange hashpartitioning"), plan.count("SortMergeJoin")) == (
        5,
        1,
    ) and "stack(" not in plan


def test_municipal_facts_are_unchanged_without_registry_broadcast(
    spark, odd_data, monkeypatch
):
    expected = to_sorted_tuples(build_municipal_facts(spark, odd_data))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(build_municipal_facts(spark, odd_data), expected)


def test_large_region_is_sorted_with_range_partitioning(spark, many_slices):
    names_df = spark.range(3000).selectExpr(
        "'Stort län' AS region", "'Ort ' || (id % 1000) AS municipality"
    )
    members_df = collect_region_members(
        names_df.selectExpr("*", "'Alla' AS sector", "'Alla' AS subsector")
    )
    assert members_df.collect() == [
        ("Stort län", sorted(f"Ort {i}" for i in range(1000)))
    ]
    assert "rangepartitioning" in get_executed_plan(
        members_df
    ) and "collect_set" not in get_executed_plan(members_df)


def test_filter_on_meets_budget_does_not_recompute_fit(spark, odd_data):
    outlook_df = JOBS["municipal_outlook"](spark, odd_data)
    assert (
        get_executed_plan(outlook_df.where("meets_budget")).count("abs(")
        == get_executed_plan(outlook_df).count("abs(")
        > 0
    )


def test_each_charger_line_is_parsed_once(spark, odd_data, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        get_executed_plan(JOBS["vehicles_per_charger"](spark, odd_data)).count(
            "from_csv"
        )
        == 1
    )


def test_series_are_partially_deduplicated_before_single_shuffle(spark, odd_data):
    _, before_shuffle = get_executed_plan(JOBS["trend_fit"](spark, odd_data)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_skew_join_splits_hot_key_when_lookup_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key_expr = "IF(id < 40000, 'hot', string(id)) AS name"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", skewed_key_expr
    )
    lookup_df = deduplicate_by_name(
        skewed_df.withColumnRenamed("payload", "row_id").selectExpr(
            "*", "row_id AS first_row"
        )
    )
    joined_df = join_skewed_lookup(skewed_df, lookup_df, ["name"]).selectExpr(
        "count(first_row)", "max(payload)"
    )
    assert joined_df.collect()[0][0] == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("known_count", "is_broadcast"), [(10, True), (11, False)])
def test_filter_keys_are_broadcast_only_up_to_row_limit(
    spark, configure, monkeypatch, known_count, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    filtered_df = filter_by_keys(spark.range(100), spark.range(known_count))
    assert len(filtered_df.collect()) == known_count
    assert ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast
