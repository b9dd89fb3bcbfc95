"""Fuzzy name matching: find the closest known name within edit distance 2, exactly and without a cross join.

Two names within two edits become equal after deleting at most two characters from each, so both sides are joined
on their deletion variants, which only near-identical names share. Few variants are needed, because the edits can be
assumed to lie at the first and last positions where the names differ. Characters are therefore only deleted at
*branch positions*, where a name diverges from another name after a common prefix or suffix. Long names and long
shared prefixes add no variants.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.picking import first_per_key
from tonnewise.operators.tasks import repartition_by_keys
from tonnewise.sources.folders import checkpointed

MAX_EDIT_DISTANCE = 2
SIDE_FILTERS = {"asked": "NOT is_known", "offered": "is_known"}


def find_closest_names(names_df: DataFrame, known_names_df: DataFrame) -> DataFrame:
    """Return the ``suggestion`` and ``distance`` for each name with a known name within ``MAX_EDIT_DISTANCE``.

    Both DataFrames must have distinct values in the column ``name``. Matching is case-insensitive; ties go to the
    known name that sorts first.
    """
    all_names_df = names_df.selectExpr("name", "false AS is_known").union(
        known_names_df.selectExpr("name", "true AS is_known")
    )
    # Use hashes instead of the strings until the last step. A collision can only add a candidate.
    normalised_df = checkpointed(
        repartition_by_keys(all_names_df, "name").selectExpr(
            "*", "lower(name) AS text", "xxhash64(name) AS id"
        )
    )
    keys_df = checkpointed(
        _build_deletion_keys(
            repartition_by_keys(normalised_df, "id").join(
                _find_branch_positions(normalised_df), "id", "left"
            )
        )
    )
    query_keys_df, known_keys_df = (
        keys_df.where(condition).selectExpr("key", f"id AS {side}")
        for side, condition in SIDE_FILTERS.items()
    )
    pairs_df = (
        query_keys_df.hint("merge")
        .join(known_keys_df, "key")
        .select(*SIDE_FILTERS)
        .distinct()
    )
    for side, condition in SIDE_FILTERS.items():
        lookup_df = normalised_df.where(condition).selectExpr(
            f"id AS {side}", f"struct(name, text) AS {side}_as"
        )
        pairs_df = join_skewed_lookup(pairs_df, lookup_df, [side], "inner")
    distances_df = pairs_df.selectExpr(
        "asked_as.name",
        "offered_as.name AS suggestion",
        f"levenshtein(asked_as.text, offered_as.text, {MAX_EDIT_DISTANCE}) AS distance",
    )
    return first_per_key(
        distances_df.where("distance >= 0"), ["name"], "distance", "suggestion"
    )


def _find_branch_positions(names_df: DataFrame) -> DataFrame:
    """Return the 1-based branch positions per ``id``, for prefixes (``front``) and suffixes (``back``).

    A branch only counts if its prefix or suffix is shared by both a query name and a known name.
    """
    affixes_df = names_df.selectExpr(
        "*", "explode(sequence(0, length(text))) AS depth"
    ).selectExpr(
        "id",
        "is_known",
        """stack(2, true, xxhash64(left(text, depth)), depth + 1, substring(text, depth + 1, 1),
                    false, xxhash64(right(text, depth)), length(text) - depth, substring(text, -depth - 1, 1))
           AS (from_front, passed, position, character)""",
    )
    is_branch_sql = "min(hash(character)) < max(hash(character)) AND bool_or(is_known) AND NOT bool_and(is_known)"
    branches_df = (
        affixes_df.groupBy("from_front", "passed")
        .agg(expr(f"{is_branch_sql} AS is_fork"))
        .where("is_fork")
    )
    positions_df = join_skewed_lookup(
        affixes_df.where("character != ''"),
        branches_df,
        ["from_front", "passed"],
        "left_semi",
    )
    return positions_df.groupBy("id").agg(
        expr("collect_set(position) FILTER (WHERE from_front) AS front"),
        expr("collect_set(position) FILTER (WHERE NOT from_front) AS back"),
    )


def _build_deletion_keys(names_df: DataFrame) -> DataFrame:
    """Build a hashed join ``key`` for each deletion at a prefix branch, at a later suffix branch, or at both.

    Two adjacent characters may also be deleted together, which covers names that differ by a two-character insertion.
    Position 0 means no deletion.
    """
    later_positions_sql = "filter(array_union(coalesce(back, array()), array(earlier + 1)), position -> position > earlier)"
    variants_df = names_df.selectExpr(
        "*", "explode(coalesce(front, array()) || array(0)) AS earlier"
    ).selectExpr("*", f"explode({later_positions_sql} || array(0)) AS later")
    shortened_df = variants_df.selectExpr(
        "*", f"{_deleted('text', 'later')} AS shorter"
    )
    return shortened_df.selectExpr(
        "id", "is_known", f"xxhash64({_deleted('shorter', 'earlier')}) AS key"
    )


def _deleted(text_col: str, position_col: str) -> str:
    return f"left({text_col}, {position_col} - 1) || substring({text_col}, {position_col} + 1)"
