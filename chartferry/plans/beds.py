"""Reports on beds and their attributes for patient placement and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.ordering import ascending
from chartferry.operators.joins import join_null_safe
from chartferry.operators.lists import concat_group_values
from chartferry.operators.running import HotKeys
from chartferry.sources.tables import Source, read_setup_table, read_table

# The six levels of the location hierarchy, top down, mapped from report name to source column.
LEVELS = {
    "organization": "institution_display",
    "building": "building_display",
    "floor_level": "floor_display",
    "nurse_unit": "unit_display",
    "room": "room_display",
    "bed": "bed_display",
}
UNIT = ["organization", "building", "floor_level", "nurse_unit"]


def read_active_beds(spark: SparkSession, source: Source) -> DataFrame:
    """Read active beds, adding the IDs of their current attributes as ``open_attributes``."""
    return (
        read_table(spark, source, "care_location")
        .where("location_type = 'Bed' AND active_ind = 1 AND NOT delete_ind")
        .withColumnsRenamed({column: level for level, column in LEVELS.items()})
        .withColumn(
            "open_attributes",
            F.expr(
                "filter(attribute_links, link -> link.end_dttm IS NULL).reference_attribute_id"
            ),
        )
    )


def bed_attributes(
    spark: SparkSession, source: Source, *, floor: str = "1st Floor"
) -> DataFrame:
    """Return one floor's beds, sorted, with their open attributes as a comma-separated string.

    Beds that never had an attribute are included, but beds whose attributes have all ended are not;
    :func:`bed_attributes_keep_ended` includes those too. Identically named locations are merged.
    """
    beds = (
        read_active_beds(spark, source)
        .where(F.col("floor_level") == floor)
        .where("size(open_attributes) > 0 OR (size(attribute_links) > 0) IS NOT TRUE")
    )
    return _build_attribute_lists(beds, _read_attribute_names(spark, source)).orderBy(
        *ascending(*LEVELS)
    )


def bed_attributes_keep_ended(spark: SparkSession, source: Source) -> DataFrame:
    """List open attributes for beds on all floors, including beds whose attributes all ended."""
    return _build_attribute_lists(
        read_active_beds(spark, source), _read_attribute_names(spark, source)
    )


def bed_capacity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count all beds and beds with an open attribute at each depth from unit (4) to total (0)."""
    beds = read_active_beds(spark, source)
    counts = (
        F.count("*").alias("bed_count"),
        F.count_if(F.size("open_attributes") > 0).alias("equipped_count"),
    )
    depth = len(UNIT) - F.bit_count(F.grouping_id())
    grouping_sets = [UNIT[: i + 1] for i in range(len(UNIT))]
    subtotals = beds.groupingSets(grouping_sets, *UNIT).agg(
        depth.alias("depth"), *counts
    )
    # Aggregate the grand total separately because a rollup omits it on empty input.
    grand_total = beds.agg(F.lit(0).alias("depth"), *counts)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *UNIT, "bed_count", "equipped_count"
    )


def unit_attribute_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of beds with each attribute, per nursing unit."""
    beds = read_active_beds(spark, source)
    attribute_counts = (
        beds.withColumn("code", F.explode("open_attributes"))
        .join(_read_attribute_names(spark, source), "code")
        .groupBy(*UNIT, "attribute_name")
        .agg(F.count_distinct("location_id").alias("bed_count"))
    )
    unit_sizes = beds.groupBy(*UNIT).agg(F.count("*").alias("unit_beds"))
    return join_null_safe(attribute_counts, unit_sizes, UNIT).selectExpr(
        *attribute_counts.columns, "bed_count / unit_beds AS bed_share"
    )


def _read_attribute_names(spark: SparkSession, source: Source) -> DataFrame:
    attributes = read_setup_table(spark, source, "reference_attribute")
    return attributes.selectExpr("code", "display AS attribute_name").dropna()


def _build_attribute_lists(beds: DataFrame, names: DataFrame) -> DataFrame:
    links = beds.withColumn("code", F.explode_outer("open_attributes"))
    named_links = links.join(names, "code", "left")
    hot_keys = HotKeys.of(links.select(*LEVELS))
    aggregated = concat_group_values(
        named_links, list(LEVELS), "attribute_name", ", ", hot=hot_keys
    )
    return aggregated.withColumnRenamed("attribute_name", "location_attributes")
