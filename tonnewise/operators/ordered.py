"""Skew-safe running sums, lag and lead, ranks and medians for groups of any size.

A window partitioned by the group keys sends each whole group to one task. To avoid that, rows are first
range-partitioned into slices of similar size. Windows then run within each slice, and values needed from other
slices (a sum, a first or a last value) are computed from one summary row per group and slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.sources.folders import checkpointed

# Minimum number of sampled rows for a key to be treated as large.
LARGE_KEY_SAMPLE_ROWS = 100


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str], row_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups below roughly ``row_threshold`` rows and all other groups (``None`` if there are none).

    Large groups are detected by sampling. This only affects which output a group goes to: every row is in exactly one.
    """
    fraction = min(LARGE_KEY_SAMPLE_ROWS / row_threshold, 1.0)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    large_keys_df = broadcast_if_small(
        counts_df.where(f"count >= {fraction * row_threshold}").drop("count")
    )
    if large_keys_df.isEmpty():
        return df, None
    return join_skewed_lookup(df, large_keys_df, keys, "left_anti"), join_skewed_lookup(
        df, large_keys_df, keys, "left_semi"
    )


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups, range-partitioned into slices. Rows must be unique on ``keys`` and ``order``, with non-null keys.

    ``stored`` is the checkpoint that the slice summaries are read from, so expressions passed to the methods
    may only reference its columns. It is ``None`` if every group is small enough to be a single slice.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    stored: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition groups of any size into slices, with the partition id in ``_slice``."""
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        # Range boundaries are sampled, so checkpoint to fix the slices before they are read twice.
        checkpoint_df = checkpointed(partitioned_df)
        return cls(checkpoint_df, keys, order, checkpoint_df)

    @property
    def _place(self) -> list[str]:
        return list(self.keys) if self.stored is None else [*self.keys, "_slice"]

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._place).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _carry(
        self, slice_aggs: Sequence[Column], carry_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate each group's slices, evaluate ``carry_columns`` over the summaries and join them to the rows."""
        if self.stored is None:
            return self.rows.withColumns(dict.fromkeys(carry_columns, lit(None)))
        summary_df = (
            self.stored.groupBy(*self._place)
            .agg(*slice_aggs)
            .withColumns(dict(carry_columns))
        )
        carry_df = summary_df.select(*self._place, *carry_columns).dropna(
            "all", subset=list(carry_columns)
        )
        # Safe to broadcast: only groups that span a slice boundary carry values, so at most two rows per slice remain.
        return self.rows.join(broadcast(carry_df), self._place, "left")

    def where(self, condition: Column | str) -> Self:
        """Filter the rows. The slice assignments remain valid."""
        filtered_df = self.rows.where(condition)
        if self.stored is None:
            return replace(self, rows=filtered_df)
        checkpoint_df = checkpointed(filtered_df)
        return replace(self, rows=checkpoint_df, stored=checkpoint_df)

    def with_running_sums(self, **expressions: str) -> Self:
        """Add the running sum (``<keyword>``) and group total (``all_<keyword>``) of each non-null SQL expression."""
        start = Window.unboundedPreceding
        current = Window.currentRow
        end = Window.unboundedFollowing
        slice_aggs = []
        carry_columns = {}
        output_columns = {}
        for name, expression in expressions.items():
            total = F.sum(expr(expression))
            slice_aggs.append(total.alias(name))
            carry_columns[f"_before_{name}"] = F.sum(name).over(
                self._across.rowsBetween(start, -1)
            )
            carry_columns[f"_after_{name}"] = F.sum(name).over(
                self._across.orderBy(desc("_slice")).rowsBetween(start, -1)
            )
            sum_before, sum_after = (
                expr(f"coalesce(_{side}_{name}, 0)") for side in ("before", "after")
            )
            output_columns[name] = sum_before + total.over(
                self._inside.rowsBetween(start, current)
            )
            output_columns[f"all_{name}"] = (
                sum_before
                + total.over(self._inside.rowsBetween(start, end))
                + sum_after
            )
        return replace(
            self,
            rows=self._carry(slice_aggs, carry_columns)
            .withColumns(output_columns)
            .drop(*carry_columns),
        )

    def with_previous(self, column: str, output_col: str) -> Self:
        """Add the lag of a non-null column within each group; null for the group's first row."""
        last_value = max_by(column, struct(*self.order)).alias("_edge")
        df = self._carry([last_value], {output_col: lag("_edge").over(self._across)})
        return replace(
            self,
            rows=df.withColumn(
                output_col, coalesce(lag(column).over(self._inside), output_col)
            ),
        )

    def with_next(self, column: str, output_col: str) -> Self:
        """Add the lead of a non-null column within each group; null for the group's last row."""
        first_value = min_by(column, struct(*self.order)).alias("_edge")
        df = self._carry([first_value], {output_col: lead("_edge").over(self._across)})
        return replace(
            self,
            rows=df.withColumn(
                output_col, coalesce(lead(column).over(self._inside), output_col)
            ),
        )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with the row counts ``below``, ``equal`` and ``above``.

    Values are aggregated before sorting, so even a heavily skewed value is reduced to a single row.
    """
    counts_df = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(count("*").alias("equal"))
    )
    cumulative_df = (
        SlicedGroups.of(counts_df, keys, [value_col])
        .with_running_sums(counted="equal")
        .rows
    )
    return cumulative_df.selectExpr(
        *keys,
        value_col,
        "counted - equal AS below",
        "equal",
        "all_counted - counted AS above",
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count."""
    middle_values_df = compute_value_ranks(df, keys, value_col).where(
        "abs(below - above) <= equal"
    )
    return middle_values_df.groupBy(*keys).agg(avg(value_col).alias(output_col))
