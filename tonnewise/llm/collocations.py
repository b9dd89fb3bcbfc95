"""Collocation extraction, ranked per language.

A phrase's score is the minimum over its two-way splits. If the phrase occurs a times, its left part l times and its
right part r times, the split scores a² / (l r): the symmetric conditional probability of Silva and Lopes (1999).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, split

from tonnewise.llm.frequent_phrases import (
    DEFAULT_SAMPLING,
    SamplingConfig,
    find_frequent_phrases,
)
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.ordered import SlicedGroups

SCORE_SCALE = 1_000_000

# Limits for broadcasting the counts of the most frequent phrases: the number of phrases and the bytes per phrase.
COMMON_PHRASES = 10_000
COMMON_PHRASE_BYTES = 200


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
    top_k: int | None = 2000,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Return each language's ``top_k`` phrases (all if None) of 2 to ``max_words`` words with ``min_count``+ occurrences.

    A phrase is excluded if a longer candidate contains it and accounts for at least ``subsumption_percent`` percent of
    its occurrences. Returns ``lang``, ``rank`` (1-based), ``phrase``, the counts ``a``, ``l`` and ``r`` of its
    lowest-scoring split, the language's word count ``n``, the ``score`` in millionths (floored exactly) and
    ``counted_in``, the pass that counted the phrase. If splits tie, the first is used. Ties in score are ranked by
    ``a`` descending, then by the phrase's UTF-8 bytes.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted. Empty input returns
    no rows, other columns are ignored and texts are not truncated. See ``find_frequent_phrases`` for the definition
    of a phrase.
    """
    if max_words < 2:
        raise ValueError("a collocation has at least two words")
    counts_df = find_frequent_phrases(docs_df, min_count, max_words, sampling)
    scored_df = _with_min_split_score(counts_df, max_words).where(
        f"longer IS NULL OR 100 * longer < {subsumption_percent} * a"
    )
    sortable_df = scored_df.selectExpr("*", "-score AS by_score", "-a AS by_count")
    ranked_df = (
        SlicedGroups.of(sortable_df, ["lang"], ["by_score", "by_count", "phrase"])
        .with_running_sums(rank="1")
        .rows
    )
    top_df = ranked_df if top_k is None else ranked_df.where(col("rank") <= top_k)
    return top_df.select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "counted_in"
    )


def split_score_sql(a: str, left_count: str, right_count: str) -> str:
    """Build the SQL for a split's score from its three count expressions. Exact for counts below 10¹⁶."""
    return f"CAST({a} AS DECIMAL(19)) * {a} * {SCORE_SCALE} DIV (CAST({left_count} AS DECIMAL(19)) * {right_count})"


def _with_min_split_score(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Return multi-word phrases with ``a, l, r, n, score`` and ``longer``, the highest count of a containing phrase.

    A phrase is never more frequent than its parts, so only containing phrases with one extra word need checking.
    """
    candidates_df = counts_df.where("words > 1").withColumn(
        "tokens", split("phrase", " ")
    )
    split_points = range(1, max_words)
    part_exprs = {"n": "''"}
    for split_point in split_points:
        part_exprs[f"l{split_point}"] = (
            f"IF(words > {split_point}, {_phrase_slice_sql(1, split_point)}, NULL)"
        )
        part_exprs[f"r{split_point}"] = (
            f"IF(words > {split_point}, {_phrase_slice_sql(split_point + 1, 'words')}, NULL)"
        )
    stack_args = ", ".join(
        f"'{role}', {part_expr}" for role, part_expr in part_exprs.items()
    )
    parts_df = candidates_df.selectExpr(
        "lang", "phrase", f"stack({len(part_exprs)}, {stack_args}) AS (role, part)"
    )
    subphrases_expr = f"explode(array({_phrase_slice_sql(1, 'words - 1')}, {_phrase_slice_sql(2, 'words')})) AS phrase"
    role_counts_df = (
        candidates_df.selectExpr("lang", "phrase", "'a' AS role", "count", "counted_in")
        .unionByName(_with_part_counts(parts_df.dropna(subset="part"), counts_df), True)
        .unionByName(
            candidates_df.where("words > 2").selectExpr(
                "lang", subphrases_expr, "'longer' AS role", "count"
            ),
            True,
        )
    )
    role_aggs = [
        expr(f"max(count) FILTER (WHERE role = '{role}') AS {role}")
        for role in ("a", "longer", *part_exprs)
    ]
    score_exprs = [
        f"nvl2(l{k}, struct({split_score_sql('a', f'l{k}', f'r{k}')} AS score, {k} AS cut, l{k} AS l, r{k} AS r), NULL)"
        for k in split_points
    ]
    return (
        role_counts_df.groupBy("phrase", "lang")
        .agg(*role_aggs, F.max("counted_in").alias("counted_in"))
        .selectExpr("*", f"array_min(array({', '.join(score_exprs)})) AS weakest")
        .select("lang", "phrase", "a", "n", "longer", "counted_in", "weakest.*")
    )


def _phrase_slice_sql(first: int, length: int | str) -> str:
    return f"array_join(slice(tokens, {first}, {length}), ' ')"


def _with_part_counts(parts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace each row's ``part`` with that part's ``count``.

    Words like "the" occur in many phrases and would skew the join. The most frequent parts are resolved with a
    broadcast join, and those rows then use their own phrase as the join key, so that no single part overloads a task.
    """
    lookup_df = counts_df.selectExpr("lang", "phrase AS part", "count")
    short_parts_df = lookup_df.where(
        f"octet_length(lang || part) <= {COMMON_PHRASE_BYTES}"
    )
    common_parts_df = (
        short_parts_df.orderBy(desc("count"))
        .limit(COMMON_PHRASES)
        .withColumnRenamed("count", "known")
    )
    prejoined_df = parts_df.join(broadcast(common_parts_df), ["lang", "part"], "left")
    joined_df = join_skewed_lookup(
        prejoined_df.withColumn("part", expr("nvl2(known, phrase, part)")),
        lookup_df,
        ["part", "lang"],
    )
    return joined_df.selectExpr(
        "lang", "phrase", "role", "coalesce(known, count) AS count"
    )
