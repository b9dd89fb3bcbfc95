"""Strict parsing of JSON strings that may not match the expected schema.

A field declared as ``string`` preserves any JSON value as text. Parsing a document one level at a time this way lets
a malformed element become null without affecting its siblings. The variant type would do the same, but Spark decodes
variant strings with the JVM's default charset, which corrupts names when that charset is not UTF-8.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the entire string is a single valid JSON object. Null input returns false.

    Spark's parser stops after the first value and ignores trailing content. To detect trailing content, the string
    is parsed as the first element of an array, followed by a sentinel. The sentinel is a hash of the input, so the
    input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    array_json = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))

    def is_fully_parsed(items: Column) -> Column:
        return (
            (size(items) == 2)
            & get(items, 0).isNotNull()
            & (get(items, 1)["_end"] == sentinel)
        )

    return exists(
        array(
            from_json(array_json, "array<struct<_end: string>>", STRICT_JSON_OPTIONS)
        ),
        is_fully_parsed,
    ).eqNullSafe(True)


def parse_json_object(
    text: Column | str, schema: str, is_valid: Column | None = None
) -> Column:
    """Parse a JSON object with the given schema, returning null unless the entire string is valid.

    Pass a precomputed ``is_json_object`` result as ``is_valid`` to avoid an extra pass over the string.
    """
    return when(
        is_json_object(text) if is_valid is None else is_valid,
        from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def extract_json_string(text: Column, path: str) -> Column:
    """Return the value at a JSON path if it is a string, otherwise null."""
    is_string = (
        schema_of_variant(try_variant_get(try_parse_json(text), path, "variant"))
        == "STRING"
    )
    return when(is_string, get_json_object(text, path))
