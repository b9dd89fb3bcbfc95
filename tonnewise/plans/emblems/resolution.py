"""Resolve place names to emblems: rank the search hits, then select the top-ranked hit that has an image.

Both steps use responses that have already been fetched and stored. This module makes no network calls.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    from_json,
    json_object_keys,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from tonnewise.functions.json_text import (
    is_json_object,
    parse_json_object,
    extract_json_string,
)
from tonnewise.functions.names import search_key
from tonnewise.functions.text import build_file_url, null_to_blank
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.picking import first_per_key, last_per_key
from tonnewise.sources.tables import read_table

SEARCH_KIND = "search"
CLAIMS_KIND = "claims"
BASE_URL = "https://media.example/file/"

# Sort order for deduplicating the responses to a request. The latest is kept, regardless of its status.
RESPONSE_ORDER = ("fetched_at", "response_id")

# Properties that hold file names, in priority order: coat of arms, logo, image.
IMAGE_PROPERTIES = ("P94", "P154", "P18")
GENERAL_IMAGE_PROPERTY = "P18"
VALUE_PATH = "$.mainsnak.datavalue.value"
# Patterns that identify a general image as an emblem, and a label as a municipality's.
EMBLEM_PATTERN = "(?i)vapen|coat_of_arms"
MUNICIPAL_PATTERN = "(?i)kommun|municipality"

EXACT_MUNICIPAL = 1
OTHER_MUNICIPAL = 2
EXACT_OTHER = 3
UNRELATED = 4


def get_latest_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Return the latest response for each request of the given kind, without parsing older bodies."""
    return last_per_key(
        responses.where(f"kind = '{kind}'"), ["request"], *RESPONSE_ORDER
    )


def with_response_state(responses: DataFrame) -> DataFrame:
    """Add a ``state`` column that classifies each response as ``failed``, ``unreadable`` or ``done``."""
    # Only extract the JSON keys if the body contains "error", or a Unicode-escaped ASCII letter that could be part of it.
    may_have_error = col("body").contains("error") | col("body").rlike(r"\\u00[67]")
    has_error = may_have_error & array_contains(json_object_keys("body"), "error")
    state = (
        when(expr("http_status IS DISTINCT FROM 200"), "failed")
        .when(~col("is_object") | has_error, "unreadable")
        .otherwise("done")
    )
    return responses.withColumn("is_object", is_json_object("body")).withColumn(
        "state", state
    )


def _parse_body(responses: DataFrame, schema: str) -> Column:
    """Parse each valid body with ``schema``, reusing the validity check from ``with_response_state`` if present."""
    return parse_json_object(
        "body", schema, col("is_object") if "is_object" in responses.columns else None
    )


def parse_searches(searches: DataFrame, *keep: str) -> DataFrame:
    """Parse each search into its ``term`` and ``hits``, best match first. ``hits`` is null for an unreadable body."""

    def classify_hit(hit: Column, index: Column) -> Column:
        label = null_to_blank(hit["label"])
        is_exact = search_key(label) == search_key("request")
        municipal_class = when(is_exact, EXACT_MUNICIPAL).otherwise(OTHER_MUNICIPAL)
        other_class = when(is_exact, EXACT_OTHER).otherwise(UNRELATED)
        return struct(
            when(label.rlike(MUNICIPAL_PATTERN), municipal_class)
            .otherwise(other_class)
            .alias("match_class"),
            (index + 1).alias("search_position"),
            hit["id"].alias("entity_id"),
            label.alias("label"),
        )

    raw_hits = _parse_body(searches, "search array<string>")["search"]
    classified = transform(
        transform(raw_hits, lambda hit: from_json(hit, "id string, label string")),
        classify_hit,
    )
    hits = F.filter(classified, lambda hit: hit["entity_id"].isNotNull())
    return searches.select(
        expr("request AS term"), sort_array(hits).alias("hits"), *keep
    )


def parse_claims(claims: DataFrame, *keep: str) -> DataFrame:
    """Return each entity's first image ``property`` that has statements, and its first usable ``file_name``.

    If none of that property's statements is usable, ``file_name`` is null; there is no fallback to the next property.
    """
    entity_json = try_element_at(
        _parse_body(claims, "entities map<string, string>")["entities"], "request"
    )
    schema_fields = ", ".join(f"{name}: array<string>" for name in IMAGE_PROPERTIES)
    entities = claims.withColumn(
        "claims", from_json(entity_json, f"claims struct<{schema_fields}>")["claims"]
    )

    property_structs = ", ".join(
        f"struct('{name}' AS property, claims.{name} AS statements)"
        for name in IMAGE_PROPERTIES
    )
    first_non_empty = (
        f"get(filter(array({property_structs}), p -> size(p.statements) > 0), 0)"
    )
    selected = entities.selectExpr(
        "request AS entity_id", f"inline(array({first_non_empty}))", *keep
    )

    file_names = transform(
        "statements",
        lambda statement: translate(
            extract_json_string(statement, VALUE_PATH), " ", "_"
        ),
    )
    is_usable = f"name != '' AND (property != '{GENERAL_IMAGE_PROPERTY}' OR name RLIKE '{EMBLEM_PATTERN}')"
    return selected.withColumn("names", file_names).selectExpr(
        "entity_id",
        "property",
        f"get(filter(names, name -> {is_usable}), 0) AS file_name",
        *keep,
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse every search and claims response, replacing its body with the parsed fields and its ``state``."""
    searches, claims = (
        with_response_state(responses.where(f"kind = '{kind}'"))
        for kind in (SEARCH_KIND, CLAIMS_KIND)
    )
    keep = ("kind", *RESPONSE_ORDER, "state")
    images = parse_claims(claims, *keep).withColumnRenamed("entity_id", "request")
    hits = parse_searches(searches, *keep).withColumnRenamed("term", "request")
    return images.unionByName(hits, allowMissingColumns=True)


class ParsedResponses(NamedTuple):
    """Parsed ``searches`` and entity ``images``, each with a ``state`` column."""

    searches: DataFrame
    images: DataFrame

    @classmethod
    def of(cls, responses: DataFrame) -> Self:
        """Parse the latest response for each request."""
        searches, claims = (
            with_response_state(get_latest_responses(responses, kind))
            for kind in (SEARCH_KIND, CLAIMS_KIND)
        )
        return cls(parse_searches(searches, "state"), parse_claims(claims, "state"))

    @classmethod
    def of_parsed(cls, parsed: DataFrame) -> Self:
        """Select the latest row for each request from the output of ``parse_responses``."""
        return cls(
            get_latest_responses(parsed, SEARCH_KIND).selectExpr(
                "request AS term", "hits", "state"
            ),
            get_latest_responses(parsed, CLAIMS_KIND).selectExpr(
                "request AS entity_id", "property", "file_name", "state"
            ),
        )


def explode_search_hits(searches: DataFrame) -> DataFrame:
    """Explode parsed searches into one row per hit with its ``hit_rank``. A term without hits keeps one row of nulls."""
    hits = searches.selectExpr("term", "posexplode_outer(hits) AS (position, hit)")
    return hits.selectExpr(
        "term",
        "position + 1 AS hit_rank",
        "hit.entity_id",
        "hit.label",
        "hit.search_position",
        "hit.match_class",
    )


def select_best_emblems(
    searches: DataFrame, images: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Select each search term's top-ranked hit that has an image file, or nulls if there is none."""
    hits = join_skewed_lookup(
        explode_search_hits(searches),
        images.select("entity_id", "file_name"),
        ["entity_id"],
    )
    best_hits = first_per_key(hits, ["term"], "file_name IS NULL", "hit_rank")
    match_exprs = [
        f"nvl2(file_name, {name}, NULL) AS {name}"
        for name in ("entity_id", "hit_rank", "match_class")
    ]
    return best_hits.selectExpr("term", *match_exprs, "file_name").withColumn(
        "url", build_file_url(base_url, "file_name")
    )


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the latest search response for each term in ``data_dir``."""
    return parse_searches(
        get_latest_responses(
            read_table(spark, data_dir, "entity_responses"), SEARCH_KIND
        )
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each term's hits: exact municipality matches first, then other municipalities, then the rest."""
    return explode_search_hits(read_searches(spark, data_dir)).where(
        "hit_rank IS NOT NULL"
    )


def pick_claim_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fetched entity's emblem file: its coat of arms, its logo or an image named like an emblem."""
    return parse_claims(
        get_latest_responses(
            read_table(spark, data_dir, "entity_responses"), CLAIMS_KIND
        )
    )


def resolve_emblem(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the emblem file name and URL for each search term, or nulls if no hit has an emblem."""
    return select_best_emblems(
        read_searches(spark, data_dir), pick_claim_image(spark, data_dir), base_url
    )
