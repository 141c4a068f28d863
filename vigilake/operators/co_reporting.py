"""Co-occurrence analysis of devices on the same report, which the primary-device view omits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    with_global_row_number,
    materialize,
)
from vigilake.names import REPORT_KEY
from vigilake.operators.components import connected_components
from vigilake.operators.star import select_primary_device

# Placeholder values for a missing brand name.
UNKNOWN_BRANDS = ("", "UNK", "UNKNOWN")

# Target names per salt bucket. Larger reports are split across tasks when names are paired.
NAMES_PER_LANE = 128

_MANUFACTURER_COLUMN = "device_manufacturer_name"


def rank_secondary_manufacturers(devices: DataFrame) -> DataFrame:
    """Rank manufacturers by the number of reports that list them only for secondary devices."""
    keyed_devices = devices.where(F.isnotnull(REPORT_KEY))
    primary = select_primary_device(keyed_devices).select(
        REPORT_KEY, F.col(_MANUFACTURER_COLUMN).alias("shown")
    )
    counts = (
        skew_aware_join(
            keyed_devices.select(REPORT_KEY, _MANUFACTURER_COLUMN).dropna(),
            primary,
            REPORT_KEY,
        )
        .where(~F.col(_MANUFACTURER_COLUMN).eqNullSafe(F.col("shown")))
        .groupBy(_MANUFACTURER_COLUMN)
        .agg(F.count_distinct(REPORT_KEY).alias("hidden_reports"))
    )
    ranked = with_global_row_number(
        counts, [F.desc("hidden_reports"), _MANUFACTURER_COLUMN], "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def _find_multi_name_reports(
    devices: DataFrame, column: str, ignored: tuple[str, ...]
) -> DataFrame:
    """Return one row per report and ``name`` for reports with multiple distinct names.

    Each row includes the report's name count (``names``) and minimum name (``least``).
    """
    report_names = materialize(
        devices.where(F.isnotnull(REPORT_KEY) & ~F.col(column).isin(*ignored))
        .select(REPORT_KEY, F.col(column).alias("name"))
        .distinct()
    )
    report_stats = report_names.groupBy(REPORT_KEY).agg(
        F.count("*").alias("names"), F.min("name").alias("least")
    )
    return materialize(
        skew_aware_join(
            report_names, report_stats.where(F.col("names") > 1), REPORT_KEY
        )
    )


def _join_co_reported_names(
    report_names: DataFrame, all_report_names: DataFrame
) -> DataFrame:
    """Pair each name with every other name on the same report, as ``partner``.

    The join is salted in proportion to a report's name count to spread large reports across tasks.
    """
    salt_counts = report_names.groupBy(REPORT_KEY).agg(
        F.ceil(F.count("*") / NAMES_PER_LANE).alias("lanes")
    )
    salt_counts = materialize(salt_counts)
    n_salts = F.col("lanes")
    left = skew_aware_join(report_names, salt_counts, REPORT_KEY).withColumn(
        "lane", F.pmod(F.xxhash64("name"), n_salts)
    )
    right = skew_aware_join(all_report_names, salt_counts, REPORT_KEY).select(
        REPORT_KEY,
        F.col("name").alias("partner"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
    )
    return left.join(right, [REPORT_KEY, "lane"]).where(
        F.col("name") != F.col("partner")
    )


def co_reported_manufacturers(devices: DataFrame) -> DataFrame:
    """Count the reports shared by each pair of distinct manufacturers.

    Names are deduplicated per report first, so each report counts at most once per pair.
    """
    report_names = _find_multi_name_reports(
        devices, _MANUFACTURER_COLUMN, ignored=("",)
    )
    return (
        _join_co_reported_names(report_names, report_names)
        .where(F.col("name") < F.col("partner"))
        .groupBy(
            F.col("name").alias("manufacturer_a"),
            F.col("partner").alias("manufacturer_b"),
        )
        .agg(F.count("*").alias("shared_reports"))
    )


def _group_equivalent_values(df: DataFrame, column: str, by: str) -> DataFrame:
    """Group the values of ``column`` that occur with the same set of ``by`` values.

    Returns each value with its group's minimum value (``first``) and size (``twins``). Sets are
    compared by a 128-bit hash, so they are never collected.
    """
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), by)) for seed in range(2)]
    hashed = materialize(
        df.groupBy(column).agg(F.concat_ws(" ", *hash_parts).alias("set"))
    )
    groups = hashed.groupBy("set").agg(
        F.min(column).alias("first"), F.count("*").alias("twins")
    )
    return skew_aware_join(hashed, groups, "set").drop("set")


def _count_direct_links(report_names: DataFrame) -> DataFrame:
    """Count the distinct names that share a report with each name.

    Names with identical report sets are collapsed to one representative, as are reports with
    identical name sets. A name's largest report is then counted from its size, and only partners
    from its other reports are enumerated. This avoids generating all pairs for one very large
    report or several similar ones.
    """
    name_groups = materialize(
        _group_equivalent_values(report_names, "name", REPORT_KEY)
    )
    canonical_names = name_groups.where(F.col("name") == F.col("first")).select(
        "name", "twins"
    )
    canonical_reports = _group_equivalent_values(
        report_names, REPORT_KEY, "name"
    ).where(F.col(REPORT_KEY) == F.col("first"))
    report_names = skew_aware_join(report_names, canonical_names, "name", "left_semi")
    report_names = materialize(
        skew_aware_join(report_names, canonical_reports, REPORT_KEY, "left_semi")
    )

    largest_reports = first_per_key(
        report_names, ["name"], [F.desc("names"), REPORT_KEY]
    ).select(
        "name", F.col(REPORT_KEY).alias("home"), (F.col("names") - 1).alias("at_home")
    )
    other_reports = skew_aware_join(report_names, largest_reports, "name").where(
        F.col(REPORT_KEY) != F.col("home")
    )
    report_partners = report_names.select(
        F.col(REPORT_KEY).alias("home"), F.col("name").alias("partner")
    )
    extra_link_counts = (
        _join_co_reported_names(other_reports, report_names)
        .select("name", "home", "partner")
        .distinct()
        .join(report_partners, ["home", "partner"], "left_anti")
        .join(canonical_names.toDF("partner", "twins"), "partner")
        .groupBy("name")
        .agg(F.sum("twins").alias("away"))
    )
    n_links = (F.col("at_home") + F.coalesce("away", F.lit(0))).alias("linked_brands")
    link_counts = largest_reports.join(extra_link_counts, "name", "left").select(
        F.col("name").alias("first"), n_links
    )
    return skew_aware_join(name_groups, link_counts, "first").select(
        "name", "linked_brands"
    )


def device_systems(devices: DataFrame) -> DataFrame:
    """Group brands into systems, the connected components of the co-reporting graph."""
    report_names = _find_multi_name_reports(devices, "brand_name", UNKNOWN_BRANDS)
    # Linking each brand to its report's minimum brand yields the same components as all pairs.
    systems = connected_components(report_names.select("name", "least")).toDF(
        "name", "system_name"
    )
    system_sizes = systems.groupBy("system_name").agg(F.count("*").alias("system_size"))
    return (
        skew_aware_join(systems, system_sizes, "system_name")
        .join(_count_direct_links(report_names), "name")
        .select(
            F.col("name").alias("brand_name"),
            "system_name",
            "system_size",
            "linked_brands",
        )
    )
