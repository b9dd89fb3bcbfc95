"""Rules for normalizing place name variants to a canonical form.

Official names add a suffix and often a genitive "s" to the registry name ("Ekviks kommun" for
"Ekvik"). For some names the trailing "s" is part of the name itself; the caller marks those as protected.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, when

from tonnewise.functions.text import recode, title_case, trim

# Suffixes of official municipality names.
SUFFIX_PATTERN = " (?:kommun|stad)"


def stem(name: Column | str) -> Column:
    """Remove all suffixes from a name, keeping the genitive "s"."""
    return regexp_replace(name, SUFFIX_PATTERN, "")


def normalize_official_name(
    name: Column | str, is_protected: Column, aliases: Mapping[str, str]
) -> Column:
    """Remove every suffix and the "s" preceding it. Names without a suffix are left unchanged."""
    normalized = when(is_protected, stem(name)).otherwise(
        regexp_replace(name, f"s?{SUFFIX_PATTERN}", "")
    )
    return coalesce(recode(name, aliases), normalized)


def normalize_genitive_name(
    name: Column | str, is_protected: Column, aliases: Mapping[str, str]
) -> Column:
    """Remove every suffix and then one trailing "s", even if the name had no suffix."""
    stemmed = stem(name)
    normalized = when(is_protected, stemmed).otherwise(
        regexp_replace(stemmed, r"s\z", "")
    )
    return coalesce(recode(name, aliases), normalized)


def strip_final_suffix(name: Column | str) -> Column:
    """Remove one trailing suffix and the "s" preceding it, with no exception for protected names."""
    return trim(regexp_replace(name, rf"s?{SUFFIX_PATTERN}\z", ""))


def search_key(name: Column | str) -> Column:
    """Return the normalized key used to match a search term against a search result's label."""
    return trim(
        regexp_replace(trim(name), rf"(?i)(?:s?{SUFFIX_PATTERN}| municipality)\z", "")
    )


def normalize_upper_case_name(name: Column | str, is_region: Column) -> Column:
    """Convert a name to title case, keeping the region suffix lowercase for regions."""
    return regexp_replace(
        title_case(trim(name)), r" Län\z", when(is_region, " län").otherwise(" Län")
    )


def strip_code_prefix(place: Column | str, code_width: int) -> Column:
    """Remove a leading code and the single whitespace character after it, if present."""
    return regexp_replace(place, rf"(?s)\A.{{{code_width}}}\p{{IsWhite_Space}}", "")
