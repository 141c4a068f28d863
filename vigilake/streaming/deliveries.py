"""Maintain an event table with each partition's latest valid delivery as lines arrive.

A delivery is never known to be complete, and one late invalid line must trigger a rollback to the
previous delivery. Every line is therefore parsed once and stored, and each micro-batch recomputes
the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilake.frames import materialize_for_join, materialize
from vigilake.names import EVENTS, PARTITION_COLUMN, PARTITION_ID
from vigilake.operators.curate import parse_reports, with_event_columns, with_report_key
from vigilake.plans.landing import judge_deliveries, newest_good
from vigilake.sources.staging import DELIVERY, line_kind
from vigilake.sources.store import Store
from vigilake.streaming import runner


def process_delivery_batch(store: Store, lines: DataFrame) -> None:
    """Ingest a batch of staged lines and recompute events for the affected partitions."""
    raw_column_mapping = {
        "line_text": "payload",
        PARTITION_ID: PARTITION_COLUMN,
        "export_date": "_export_date",
    }
    raw = lines.withColumn("kind", line_kind(F.col("line_text"))).withColumnsRenamed(
        raw_column_mapping
    )
    parsed_lines = with_event_columns(parse_reports(with_report_key(raw), [EVENTS]))
    parsed_lines = materialize(
        parsed_lines.to(store.delivered_lines.schema).hint(
            "rebalance", PARTITION_COLUMN
        )
    )
    store.delivered_lines.append(parsed_lines)

    delivery_columns = {
        PARTITION_ID: F.col(PARTITION_COLUMN),
        "export_date": F.col("_export_date"),
    }
    affected_partitions = parsed_lines.select(PARTITION_COLUMN).distinct()
    stored_lines = store.delivered_lines.read_partitions(
        affected_partitions
    ).withColumns(delivery_columns)
    latest_deliveries = newest_good(judge_deliveries(stored_lines)).where(
        F.col("reports") > 0
    )
    latest_deliveries = materialize_for_join(latest_deliveries.select(*DELIVERY))
    # Resent or replayed lines match in every column, including line number, so distinct() is enough.
    events = (
        stored_lines.where(F.col("kind") == "report")
        .join(latest_deliveries, list(DELIVERY))
        .distinct()
    )
    empty_partitions = affected_partitions.join(
        latest_deliveries, F.col(PARTITION_COLUMN) == F.col(PARTITION_ID), "left_anti"
    )
    store.delivered_events.replace_partitions(
        events.hint("rebalance", PARTITION_COLUMN), empty_partitions
    )


def start_delivery_stream(
    store: Store, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``store.delivered_events`` from staged lines."""
    return runner.start(
        store,
        "deliveries",
        lines,
        lambda batch, _: process_delivery_batch(store, batch),
        trigger_interval,
    )
