"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_element_at,
    when,
)

from tonnewise.llm.corpus import (
    index_range,
    member_key,
    uniform,
    text_or_empty,
    word_count,
)
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small
from tonnewise.operators.ordered import SlicedGroups
from tonnewise.sources.folders import checkpointed

type Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A source's sampling ``rate`` is its target divided by its size (see ``compute_source_targets``). Each document gets
    floor(rate) copies, plus one more with probability equal to the fractional part. Sampling hashes ``seed``, id and
    text, so it is deterministic across reruns and retries. ``size`` is the token count and defaults to the word count.

    Returns one row per input row: ``document`` (a struct of all input columns, to avoid name collisions), ``size``,
    ``source_size``, ``target``, ``rate`` and ``copies``. A null text or size counts as 0, and null is treated as a
    separate source. Duplicate rows are each counted and get the same sampling result. Ids may be null. Documents are
    not shuffled unless there are too many sources to broadcast. Empty input returns no rows.
    """
    size = coalesce(
        (word_count(text_or_empty()) if size is None else size).cast("long"), lit(0)
    )
    rows = docs.select(
        struct("*").alias("document"),
        struct("source").alias("origin"),
        size.alias("size"),
        uniform(lit("mixing"), lit(seed), member_key()).alias("draw"),
    )
    source_sizes = rows.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(source_sizes, weights, share, max_rate)
    rates = broadcast_if_small(
        targets.select(
            struct("source").alias("origin"), "source_size", "target", "rate"
        )
    )
    copies = expr("floor(rate) + IF(draw < rate - floor(rate), 1, 0) AS copies")
    return join_skewed_lookup(rows, rates, ["origin"]).select(
        "document", "size", "source_size", "target", "rate", copies
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, share, max_rate, seed, size)
    return plan.select("document", explode(index_range(col("copies")))).select(
        "document.*"
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add ``weight``, ``target`` and ``rate`` to rows of ``source, source_size``.

    The budget, ``share`` of the total size, is allocated to sources by weight. Each target is capped at ``max_rate``
    times the source's size; the excess is redistributed by weight, or left unused if all sources are capped.
    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence that is cycled over the
    sources in code point order, nulls last. There is no limit on the number of sources.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_rate) < 0:
        raise ValueError(
            "there must be weights, and neither they, share nor max_rate may be negative"
        )
    sources = checkpointed(
        _with_source_weights(checkpointed(source_sizes), weights).select(
            "source", "source_size", "weight"
        )
    )
    budget = float(share * (sources.agg(F.sum("source_size")).first()[0] or 0))

    # Water-filling: sources reach their cap in order of size / weight. For each source, assuming all earlier ones are
    # capped gives a lower bound on the allocation per unit of weight. The largest bound is the exact value.
    active_sources = sources.where("weight > 0").selectExpr(
        "*", "0 AS mix", "source_size / weight AS depth"
    )
    cumulative = SlicedGroups.of(
        active_sources, ["mix"], ["depth", "source"]
    ).with_running_sums(sized="source_size", weighed="weight")
    remaining_budget = budget - expr("sized - source_size") * float(max_rate)
    size_per_weight = (
        cumulative.rows.agg(
            F.max(remaining_budget / expr("all_weighed - weighed + weight"))
        ).first()[0]
        or 0.0
    )

    uncapped_target = col("weight") * size_per_weight
    size = col("source_size")
    rate_cap = lit(float(max_rate))
    rate = when(size > 0, least(uncapped_target / size, rate_cap)).otherwise(0.0)
    return sources.withColumns(
        {"target": least(uncapped_target, size * rate_cap), "rate": rate}
    )


def _with_source_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        ).cast("map<string, double>")
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, "source")
        )
        return source_sizes.withColumn("weight", coalesce(weight, lit(0.0)))
    ordered = SlicedGroups.of(
        source_sizes.selectExpr("*", "0 AS mix", "source IS NULL AS unnamed"),
        ["mix"],
        ["unnamed", "source"],
    )
    weight_index = pmod(col("place") - 1, lit(len(weights))).cast("int")
    return ordered.with_running_sums(place="1").rows.withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    )
