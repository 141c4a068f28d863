"""Maintain monthly report counts per product code as raw reports arrive.

The state store holds one row per month and product code, regardless of the number of reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilake.names import DEVICES, EVENTS
from vigilake.operators.curate import (
    CHILD_LISTS,
    CORE_FIELDS,
    parse_reports,
    with_event_columns,
)
from vigilake.operators.metrics import EVENT_COUNTS, build_event_aggregates
from vigilake.operators.star import PRIMARY_DEVICE_ORDER
from vigilake.session import shuffle_partitions_at_most
from vigilake.sources.store import Store
from vigilake.streaming import runner

# Each state partition writes files in every micro-batch, and AQE can't coalesce state partitions.
# Counts are partially aggregated before the shuffle, so a few partitions suffice for any input size.
STATE_PARTITIONS = 16


def _primary_device_sort_key(device: Column) -> Column:
    """Build a struct sort key that follows ``PRIMARY_DEVICE_ORDER``, with nulls last."""
    values = {field.column: field.read(device) for field in CORE_FIELDS[DEVICES]}
    sort_fields = []
    for name in PRIMARY_DEVICE_ORDER:
        sort_fields += [values[name].isNull().alias(f"no_{name}"), values[name]]
    return F.struct(*sort_fields)


def monthly_counts(raw: DataFrame) -> DataFrame:
    """Count raw rows by month received and the product code of each row's primary device."""
    reports = parse_reports(raw, [EVENTS, DEVICES], details=False)
    primary_device = F.array_min(
        F.transform(f"report.{CHILD_LISTS[DEVICES]}", _primary_device_sort_key)
    )
    month = F.trunc("date_received", "month").alias("month_start")
    return (
        with_event_columns(reports, details=False)
        .select("*", month, primary_device["product_code"].alias("product_code"))
        .groupBy("month_start", "product_code")
        .agg(*build_event_aggregates(EVENT_COUNTS))
    )


def start_event_count_stream(
    store: Store, raw: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``store.monthly_counts`` from append-only raw rows."""

    def upsert(changed_counts: DataFrame, batch_id: int) -> None:
        store.monthly_counts.append(
            changed_counts.withColumn("batch_id", F.lit(batch_id))
        )

    with shuffle_partitions_at_most(raw.sparkSession, STATE_PARTITIONS):
        return runner.start(
            store, "event_counts", monthly_counts(raw), upsert, trigger_interval
        )
