"""Flatten raw JSON reports into the five typed tables of the star schema.

Every output row comes from exactly one raw row, and nothing is deduplicated or rejected. Curation
therefore needs no shuffle, and each partition can be rebuilt independently.
"""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from vigilake.functions.casts import compact_date, joined_list, whole_number
from vigilake.functions.payloads import parse_json_fields, parse_code_list
from vigilake.functions.text import is_redacted
from vigilake.names import (
    DEVICES,
    EVENTS,
    NARRATIVES,
    PARTITION_COLUMN,
    PATIENTS,
    PROBLEMS,
    REPORT_KEY,
    STAR_TABLES,
    TEXT_KEY,
)
from vigilake.sources import schemas

_TEXT = StringType()
_TEXT_LIST = ArrayType(StringType())
_ANY = VariantType()


@dataclass(frozen=True)
class Field:
    """Mapping from a payload field to a curated column. ``source`` defaults to the column name."""

    column: str
    source: str | None = None
    convert: Callable[[Column], Column] | None = None
    json_type: DataType = _TEXT

    def read(self, parent: Column) -> Column:
        value = reduce(
            operator.getitem, (self.source or self.column).split("."), parent
        )
        return (self.convert(value) if self.convert else value).alias(self.column)


# Fields used by metrics, search and profiling.
CORE_FIELDS = {
    EVENTS: (
        Field("event_type"),
        Field("report_source_code"),
        Field("reporter_occupation_code"),
        Field("manufacturer_name"),
        Field("report_number"),
        Field("date_received", convert=compact_date),
        Field("date_of_event", convert=compact_date),
    ),
    DEVICES: (
        Field("device_sequence_number"),
        Field("brand_name"),
        Field("generic_name"),
        Field("device_manufacturer_name", "manufacturer_d_name"),
        Field("product_code", "device_report_product_code"),
        Field("device_class", "openfda.device_class"),
        Field("medical_specialty", "openfda.medical_specialty_description"),
    ),
    NARRATIVES: (
        Field("mdr_text_key"),
        Field("text_type_code"),
        Field("narrative_text", "text"),
    ),
    PATIENTS: (
        Field("patient_sequence_number"),
        Field("patient_sex"),
        Field("patient_problems", convert=F.to_json, json_type=_ANY),
        Field(
            "outcome_codes",
            "sequence_number_outcome",
            convert=F.to_json,
            json_type=_ANY,
        ),
    ),
}

# Fields kept only for downstream consumers of the stored tables.
DETAIL_FIELDS = {
    EVENTS: (
        Field("adverse_event_flag"),
        Field("product_problem_flag"),
        Field("source_type", convert=joined_list, json_type=_TEXT_LIST),
        Field("type_of_report", convert=joined_list, json_type=_TEXT_LIST),
        Field("number_devices_in_event", convert=whole_number),
        Field("number_patients_in_event", convert=whole_number),
        Field("date_report", convert=compact_date),
    ),
    DEVICES: (
        Field("model_number"),
        Field("catalog_number"),
        Field("lot_number"),
        Field("implant_flag"),
        Field("udi_di"),
        Field("openfda_device_name", "openfda.device_name"),
        Field("regulation_number", "openfda.regulation_number"),
    ),
    PATIENTS: (Field("patient_age"), Field("patient_weight")),
}

# The payload array that is exploded to build each child table.
CHILD_LISTS = {
    DEVICES: "device",
    NARRATIVES: "mdr_text",
    PATIENTS: "patient",
    PROBLEMS: "product_problems",
}


def _get_table_fields(table: str, details: bool) -> tuple[Field, ...]:
    return CORE_FIELDS[table] + (DETAIL_FIELDS.get(table, ()) if details else ())


def _build_struct_type(fields: Iterable[Field]) -> StructType:
    struct = StructType()
    for field in fields:
        parent, _, name = (field.source or field.column).rpartition(".")
        if parent and parent not in struct.names:
            struct.add(parent, StructType())
        (struct[parent].dataType if parent else struct).add(name, field.json_type)
    return struct


def parse_reports(
    raw_df: DataFrame, tables: Iterable[str] = STAR_TABLES, details: bool = True
) -> DataFrame:
    """Parse each payload once into a ``report`` struct with only the fields ``tables`` need."""
    schema = StructType()
    for table in tables:
        if table == EVENTS:
            for field in _build_struct_type(_get_table_fields(table, details)):
                schema.add(field)
        elif table == PROBLEMS:
            schema.add(CHILD_LISTS[table], _TEXT_LIST)
        else:
            schema.add(
                CHILD_LISTS[table],
                ArrayType(_build_struct_type(_get_table_fields(table, details))),
            )
    report = parse_json_fields("payload", schema).alias("report")
    reports = raw_df.select("*", report).withColumnRenamed("report_key", REPORT_KEY)
    return reports.drop("payload", "_src_file", "_loaded_at")


def with_report_key(df: DataFrame, *extra_fields: str) -> DataFrame:
    """Extract ``report_key`` and any extra top-level fields from ``payload`` as string columns."""
    schema = _build_struct_type(Field(name) for name in (REPORT_KEY, *extra_fields))
    return df.select("*", parse_json_fields("payload", schema).alias("report")).select(
        *df.columns,
        F.col(f"report.{REPORT_KEY}").alias("report_key"),
        *[f"report.{name}" for name in extra_fields],
    )


def with_overview_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``event_type`` and ``text_count`` (the number of segments) to each raw row."""
    schema = StructType.fromDDL(
        "event_type string, mdr_text array<struct<mdr_text_key: string>>"
    )
    text_count = F.coalesce(F.array_size("report.mdr_text"), F.lit(0)).alias(
        "text_count"
    )
    reports = raw_df.select("*", parse_json_fields("payload", schema).alias("report"))
    return reports.select(*raw_df.columns, "report.event_type", text_count)


def _with_fields(df: DataFrame, parent: Column, table: str, details: bool) -> DataFrame:
    return df.select(
        "*", *[field.read(parent) for field in _get_table_fields(table, details)]
    )


def with_event_columns(reports: DataFrame, details: bool = True) -> DataFrame:
    """Add the typed columns of the event table to parsed reports."""
    events = _with_fields(reports, F.col("report"), EVENTS, details)
    lag = F.datediff("date_received", "date_of_event")
    return events.withColumns(
        {"reporting_lag_days": lag, "report_year": F.year("date_received")}
    )


def _explode_child_rows(reports: DataFrame, table: str, details: bool) -> DataFrame:
    item = F.explode(f"report.{CHILD_LISTS[table]}").alias("item")
    child_df = reports.select(REPORT_KEY, PARTITION_COLUMN, item)
    if table == PROBLEMS:
        return child_df.where(F.isnotnull("item")).withColumnRenamed(
            "item", "device_problem"
        )
    child_df = _with_fields(child_df, F.col("item"), table, details)
    if table == NARRATIVES:
        text = F.col("narrative_text")
        return child_df.where(text.isNotNull()).select(
            "*", *_text_metadata_columns(text)
        )
    return child_df


def _text_metadata_columns(text: Column) -> list[Column]:
    return [
        F.length(text).alias("narrative_length"),
        is_redacted(text).alias("redaction_flag"),
    ]


def replace_text_with_metadata(reports: DataFrame) -> DataFrame:
    """Replace the narratives in parsed reports with a metadata-only ``segments`` array."""

    def to_metadata(item: Column) -> Column:
        fields = (item[name].alias(name) for name in (TEXT_KEY, "text_type_code"))
        return F.struct(*fields, *_text_metadata_columns(item["text"]))

    report = F.col("report")
    field_name = CHILD_LISTS[NARRATIVES]
    segments = F.transform(
        F.filter(report[field_name], lambda item: item["text"].isNotNull()), to_metadata
    )
    report_without_text = report.withField(field_name, F.lit(None))
    return reports.withColumns({"segments": segments, "report": report_without_text})


def flatten(reports: DataFrame, table: str, details: bool = True) -> DataFrame:
    """Flatten parsed reports into one table of the star schema."""
    if table == EVENTS:
        df = with_event_columns(reports, details)
    else:
        df = _explode_child_rows(reports, table, details)
    columns = set(df.columns)
    return df.select(
        [c for c in StructType.fromDDL(schemas.STAR[table]).names if c in columns]
    )


def curate_table(raw_df: DataFrame, table: str, details: bool = True) -> DataFrame:
    """Build one table of the star schema from raw rows."""
    return flatten(parse_reports(raw_df, [table], details), table, details)


def explode_patient_codes(patients: DataFrame) -> DataFrame:
    """Return one row per problem or outcome code of each patient, keeping duplicates."""
    code_lists = patients.unpivot(
        [REPORT_KEY, "patient_sequence_number"],
        [
            F.col("patient_problems").alias("problem"),
            F.col("outcome_codes").alias("outcome"),
        ],
        "code_kind",
        "codes",
    )
    code = F.explode(parse_code_list(F.col("codes"))).alias("code")
    return code_lists.select(REPORT_KEY, "patient_sequence_number", "code_kind", code)
