"""The municipality-to-region hierarchy, and normalisation of source names to registry names."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tonnewise.functions.names import (
    normalize_genitive_name,
    normalize_official_name,
    stem,
    strip_final_suffix,
)
from tonnewise.functions.text import trim
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import is_broadcastable, join_skewed_lookup
from tonnewise.operators.picking import first_row_struct, deduplicate_by_name
from tonnewise.settings import NAMING, Naming
from tonnewise.sources.folders import checkpointed
from tonnewise.sources.tables import read_territory_list, read_table


class Registry:
    """Lazy views over a single table of both region and municipality codes (``row_id, code, place``)."""

    def __init__(self, codes: DataFrame, naming: Naming = NAMING) -> None:
        self.codes = codes
        self.naming = naming

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, naming: Naming = NAMING
    ) -> "Registry":
        """Read the registry from a data directory."""
        return cls(read_table(spark, data_dir, "territory_codes"), naming)

    @cached_property
    def _municipal_lines(self) -> DataFrame:
        return self.codes.where(f"length(code) = {self.naming.municipality_code_width}")

    @cached_property
    def hierarchy(self) -> DataFrame:
        """All municipality rows, each joined to the first name listed for its region code."""
        width = self.naming.region_code_width
        regions = deduplicate_by_name(
            self.codes.where(f"length(code) = {width}"), "code"
        )
        joined = join_skewed_lookup(
            self._municipal_lines.selectExpr(
                "*", f"left(code, {width}) AS region_code"
            ),
            regions.selectExpr("code AS region_code", "place AS region"),
            ["region_code"],
        )
        return joined.selectExpr("row_id", "code", "place AS municipality", "region")

    @cached_property
    def municipalities(self) -> DataFrame:
        """The hierarchy deduplicated by ``municipality``, keeping the ``code`` and ``region`` of the first row."""
        return deduplicate_by_name(self.hierarchy, "municipality")

    @cached_property
    def entries(self) -> DataFrame:
        """Municipality rows as input for ``merge_by_key``: ``name`` and a ``line`` struct with the code and region."""
        named_rows = self.hierarchy.where("municipality IS NOT NULL")
        return named_rows.select(
            expr("municipality AS name"),
            first_row_struct("code", "region").alias("line"),
        )

    @cached_property
    def municipality_names(self) -> DataFrame:
        """Distinct municipality names, in the ``name`` column."""
        return (
            self._municipal_lines.where("place IS NOT NULL")
            .selectExpr("place AS name")
            .distinct()
        )

    @cached_property
    def region_names(self) -> DataFrame:
        """Distinct names of regions with at least one municipality, in the ``name`` column."""
        return (
            self.hierarchy.where("region IS NOT NULL")
            .selectExpr("region AS name")
            .distinct()
        )

    def with_clean_name(
        self, df: DataFrame, input_col: str = "place", output_col: str = "name"
    ) -> DataFrame:
        """Add a column with official names such as "Ekviks kommun" trimmed and normalised to the registry spelling."""
        flagged = self._mark_protected(
            df.withColumn("_trimmed", trim(input_col)), "_trimmed"
        )
        cleaned = normalize_official_name(
            "_trimmed", col("_protected"), self.naming.aliases
        )
        return flagged.withColumn(output_col, cleaned).drop("_trimmed", "_protected")

    def with_genitive_name(
        self, df: DataFrame, input_col: str = "place", output_col: str = "name"
    ) -> DataFrame:
        """Add a column with names normalised to the registry spelling, including bare genitives such as "Ekviks"."""
        cleaned = normalize_genitive_name(
            input_col, col("_protected"), self.naming.aliases
        )
        return (
            self._mark_protected(df, input_col)
            .withColumn(output_col, cleaned)
            .drop("_protected")
        )

    @cached_property
    def suffixed_names(self) -> DataFrame:
        """A lookup from each ``registered_name`` that has a suffix or padding to its ``short_name``."""
        names, _ = self._irregular_names
        shortened = names.select(
            expr("name AS registered_name"),
            strip_final_suffix("name").alias("short_name"),
        )
        return shortened.where("short_name != registered_name")

    @cached_property
    def _irregular_names(self) -> tuple[DataFrame, bool]:
        """Names that need special handling during normalisation, and whether the set is small enough to broadcast."""
        name = col("name")
        names = checkpointed(
            self.municipality_names.where(
                name.endswith("s") | (strip_final_suffix(name) != name)
            )
        )
        return (broadcast(names), True) if is_broadcastable(names) else (names, False)

    def _mark_protected(self, df: DataFrame, input_col: str) -> DataFrame:
        if self.naming.protected_names is not None:
            return df.withColumn(
                "_protected", stem(input_col).isin(*self.naming.protected_names)
            )
        names, is_broadcast = self._irregular_names
        protected_stems = names.where("endswith(name, 's')").selectExpr(
            "name AS _stem", "true AS _protected"
        )
        df = df.withColumn("_stem", stem(input_col))
        if is_broadcast:
            return df.join(protected_stems, "_stem", "left").drop("_stem")
        # Filter before the join so that only rows that can match are shuffled.
        flagged = join_skewed_lookup(
            df.where("endswith(_stem, 's')"), protected_stems, ["_stem"]
        )
        return flagged.unionByName(
            df.where("endswith(_stem, 's') IS NOT TRUE"), True
        ).drop("_stem")


def code_hierarchy(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Return each municipality row of the code table with its region, or null if the region is not listed."""
    return Registry.read(spark, data_dir, naming).hierarchy


def clean_names(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Apply both normalisation rules to each distinct name in the registry and the sources that use official names."""
    registry = Registry.read(spark, data_dir, naming)
    sources = [
        registry.codes,
        read_table(spark, data_dir, "climate_plans"),
        read_table(spark, data_dir, "council_rule"),
        read_territory_list(spark, data_dir, "procurement_survey"),
    ]
    names = (
        union_all(source.selectExpr("place AS raw_name") for source in sources)
        .dropna()
        .distinct()
    )
    cleaned = registry.with_clean_name(names, "raw_name", "clean_name")
    return registry.with_genitive_name(cleaned, "raw_name", "genitive_name")
