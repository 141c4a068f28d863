"""The star schema and report-level views for slicing events without join fan-out."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    materialize_for_join,
    nulls_last,
    materialize,
)
from vigilake.names import (
    DEVICES,
    EVENTS,
    NARRATIVES,
    PARTITION_COLUMN,
    PATIENTS,
    PROBLEMS,
    REPORT_KEY,
    TEXT_KEY,
)
from vigilake.operators.curate import (
    curate_table,
    flatten,
    parse_reports,
    replace_text_with_metadata,
)
from vigilake.sources.store import Store

# A report's primary device is the first when sorted by these columns as strings, nulls last.
PRIMARY_DEVICE_ORDER = (
    "device_sequence_number",
    "brand_name",
    "product_code",
    "generic_name",
    "device_manufacturer_name",
    "device_class",
    "medical_specialty",
)

# Metric model dimensions, grouped by source table.
EVENT_DIMENSIONS = (
    "event_type",
    "report_year",
    "date_received",
    "report_source_code",
    "reporter_occupation",
)
DEVICE_DIMENSIONS = (
    "brand_name",
    "generic_name",
    "product_code",
    "device_class",
    "medical_specialty",
    "manufacturer_name",
)
REPORT_DIMENSIONS = (*EVENT_DIMENSIONS, *DEVICE_DIMENSIONS, "patient_sex")


class Star:
    """Source-independent access to the five curated tables; the entry point for all analytics.

    ``published`` is a persisted ``event_star`` result, used instead of recomputing its joins.
    ``outline`` is a precomputed ``segments`` DataFrame.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        published: DataFrame | None = None,
        outline: DataFrame | None = None,
    ):
        self.table = cache(load_table)
        self.published = published
        self._outline = outline

    @classmethod
    def stored(cls, store: Store, published: DataFrame | None = None) -> "Star":
        """Read a store's curated tables, avoiding JSON parsing."""
        return cls(lambda name: store.curated[name].read(), published)

    @classmethod
    def over_raw(cls, raw: DataFrame) -> "Star":
        """Derive the core columns from raw rows on demand. Best for reading one table once."""
        return cls(lambda name: curate_table(raw, name, details=False))

    @classmethod
    def snapshot(cls, raw: DataFrame, *tables: str, details: bool = False) -> "Star":
        """Parse and materialize the given tables' columns in one pass, for repeated reads.

        For narratives, only ``segments`` is materialized, never the text. Text is parsed from
        the raw rows on read, after any report key filter is applied.
        """
        reports = parse_reports(raw, tables, details)
        has_segments = NARRATIVES in tables
        reports = materialize(
            replace_text_with_metadata(reports) if has_segments else reports
        )

        def load_table(name: str) -> DataFrame:
            return (
                curate_table(raw, name)
                if name == NARRATIVES
                else flatten(reports, name, details)
            )

        if not has_segments:
            return cls(load_table)
        return cls(
            load_table,
            outline=reports.select(REPORT_KEY, F.inline("segments"), PARTITION_COLUMN),
        )

    @property
    def events(self) -> DataFrame:
        return self.table(EVENTS)

    @property
    def devices(self) -> DataFrame:
        return self.table(DEVICES)

    @property
    def narratives(self) -> DataFrame:
        return self.table(NARRATIVES)

    @property
    def segments(self) -> DataFrame:
        """Narrative metadata without the text: keys, type, length and redaction flag."""
        return (
            self.narratives.drop("narrative_text")
            if self._outline is None
            else self._outline
        )

    @property
    def patients(self) -> DataFrame:
        return self.table(PATIENTS)

    @property
    def problems(self) -> DataFrame:
        return self.table(PROBLEMS)

    def of_reports(self, df: DataFrame) -> "Cohort":
        """Filter every table to the report keys present in ``df``."""
        return Cohort(
            self, materialize_for_join(df.select(REPORT_KEY).dropna().distinct())
        )


class Cohort(Star):
    """A star schema filtered to a set of report keys."""

    def __init__(self, parent: Star, keys: DataFrame):
        super().__init__(
            lambda name: parent.table(name).join(keys, REPORT_KEY, "left_semi")
        )
        self.whole, self.keys = parent, keys


def select_primary_device(devices: DataFrame) -> DataFrame:
    """Select one device per report key, using ``PRIMARY_DEVICE_ORDER``."""
    return first_per_key(
        devices, [REPORT_KEY], nulls_last(*PRIMARY_DEVICE_ORDER)
    ).select(
        REPORT_KEY,
        "brand_name",
        "generic_name",
        "device_manufacturer_name",
        "product_code",
        "device_class",
        "medical_specialty",
    )


def select_primary_patient_sex(patients: DataFrame) -> DataFrame:
    """Return the minimum non-blank ``patient_sex`` per report key, defaulting to 'Unknown'."""
    min_sex = F.min(F.nullif("patient_sex", F.lit("")))
    return patients.groupBy(REPORT_KEY).agg(
        F.coalesce(min_sex, F.lit("Unknown")).alias("patient_sex")
    )


def event_star(
    star: Star, dimensions: Collection[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Join events to their primary device and patient, preserving one row per event.

    A table is joined only if it provides one of the requested dimensions.
    """
    if star.published is not None:
        return star.published
    events = star.events.withColumnRenamed(
        "reporter_occupation_code", "reporter_occupation"
    ).select(REPORT_KEY, *EVENT_DIMENSIONS, "reporting_lag_days")
    dimension_df = None
    if any(name in DEVICE_DIMENSIONS for name in dimensions):
        dimension_df = (
            select_primary_device(star.devices)
            .withColumnRenamed("device_manufacturer_name", "manufacturer_name")
            .select(REPORT_KEY, *DEVICE_DIMENSIONS)
        )
    if "patient_sex" in dimensions:
        patient_sex_df = select_primary_patient_sex(star.patients)
        dimension_df = (
            patient_sex_df
            if dimension_df is None
            else dimension_df.join(patient_sex_df, REPORT_KEY, "full")
        )
    return (
        events
        if dimension_df is None
        else skew_aware_join(events, dimension_df, REPORT_KEY, "left")
    )


def join_problems_to_events(star: Star) -> DataFrame:
    """Left join each coded problem to all event rows with the same report key."""
    problems = star.problems.select(REPORT_KEY, "device_problem")
    return skew_aware_join(
        problems, event_star(star).drop("reporting_lag_days"), REPORT_KEY, "left"
    )


def deduplicate_problems(star: Star) -> DataFrame:
    """Return distinct (report key, coded problem) pairs so duplicates cannot fan out in joins."""
    return star.problems.select(REPORT_KEY, "device_problem").distinct()


def enrich_narratives(star: Star) -> DataFrame:
    """Join each narrative segment to all of its report's event rows and its primary device."""
    segments = star.narratives.select(
        REPORT_KEY,
        TEXT_KEY,
        "text_type_code",
        "narrative_text",
        "narrative_length",
        "redaction_flag",
    )
    events = star.events.select(
        REPORT_KEY,
        "event_type",
        "date_received",
        "report_year",
        "reporter_occupation_code",
    )
    joined = skew_aware_join(segments, events, REPORT_KEY)
    return skew_aware_join(
        joined, select_primary_device(star.devices), REPORT_KEY, "left"
    )
