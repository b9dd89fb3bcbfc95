"""General-purpose text cleaning functions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    url_encode,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Replacements that convert form encoding, which Spark's url_encode produces, to URL path encoding.
FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def quoted(column_name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated as part of the name."""
    return "`" + column_name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return lit(list(values)).cast("array<string>")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Convert nulls to empty strings."""
    return coalesce(text, lit(""))


def recode(value: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up each value in ``mapping``, returning null for unmapped values."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), value
    )


def replace_values(text: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    return coalesce(recode(text, replacements), text)


def title_case(text: Column | str) -> Column:
    """Capitalise each run of letters. Unlike ``initcap``, this also starts a new word after a hyphen."""

    def capitalise(token: Column) -> Column:
        capitalised = concat(
            upper(substring(token, 1, 1)), lower(substr(token, lit(2)))
        )
        return when(token.rlike(r"\A\p{L}"), capitalised).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def split_comma_separated(*columns: Column | str) -> Column:
    """Split comma-separated columns into one array of trimmed, non-empty items, preserving order and duplicates."""
    return array_remove(transform(split(concat_ws(",", *columns), ","), trim), "")


def build_file_url(base_url: str, file_name: Column | str) -> Column:
    """Append the percent-encoded file name to ``base_url``. Returns null if the file name is null."""
    path = url_encode(file_name)
    for form_code, path_code in FORM_TO_PATH_ENCODING.items():
        path = replace(path, lit(form_code), lit(path_code))
    return concat(lit(base_url), path)
