"""Tests for stream restarts and micro-batch replays. Malformed lines are synthetic."""

import json
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    EXPORT_DATE,
    make_arrow_table,
    row_counter,
    device,
    raw_row,
    make_report,
)
from vigilake.operators.star import Star
from vigilake.sources.inputs import INPUT_SCHEMAS
from vigilake.streaming.deliveries import start_delivery_stream
from vigilake.streaming.enrichment import start_enrichment_stream
from vigilake.streaming.event_counts import start_event_count_stream
from vigilake.streaming.runner import read_parquet_stream


@pytest.fixture
def feeder(spark, store, tmp_path):
    """Return a factory for functions that write input files and run a stream until it terminates."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_feeder(table: str, start_stream):
        def feed(*files: list[dict], replay_last_batch: bool = False) -> None:
            for rows in files:
                pq.write_table(
                    make_arrow_table(table, rows),
                    input_dir / f"{uuid.uuid4().hex}.parquet",
                )
            if replay_last_batch:
                # Delete the commit marker so Spark treats the last batch as incomplete and replays it.
                (commits_dir,) = Path(store.root).glob("progress/streams/*/commits")
                last_batch_id = max(
                    int(marker.name) for marker in commits_dir.glob("[0-9]*")
                )
                for marker in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                    (commits_dir / marker).unlink(missing_ok=True)
            stream = read_parquet_stream(
                spark, str(input_dir), INPUT_SCHEMAS[table], files_per_batch=1
            )
            start_stream(stream).awaitTermination()

        return feed

    return make_feeder


def test_events_reflect_latest_valid_delivery(store, feeder):
    def make_staged_line(week: int, line_no: int, text: str) -> dict:
        delivery = {
            "partition_id": "a",
            "export_date": EXPORT_DATE + timedelta(weeks=week),
        }
        return {**delivery, "src_file": "a.zip", "line_no": line_no, "line_text": text}

    def get_event_counts() -> dict:
        return row_counter(store.delivered_events.read(), "mdr_report_key")

    feed = feeder("staged_lines", lambda stream: start_delivery_stream(store, stream))
    new_json = json.dumps(make_report("new"))
    old_json = json.dumps(make_report("old"))
    feed(
        [make_staged_line(2, 2, new_json)],
        [make_staged_line(1, 1, old_json), make_staged_line(2, 1, new_json)],
    )
    feed(replay_last_batch=True)
    assert get_event_counts() == {"new": 2}
    feed([make_staged_line(2, 3, '{"cut')])
    assert get_event_counts() == {"old": 1}
    feed([make_staged_line(3, 1, " ")])
    assert get_event_counts() == {}


def test_monthly_counts_include_late_arriving_reports(store, feeder):
    def make_event_row(key: str | None, day: str, event_type: str) -> dict:
        devices = [
            device("X", None),
            device("Y", "2", device_report_product_code="AAA"),
        ]
        return raw_row(
            make_report(key, date_received=day, event_type=event_type, device=devices)
        )

    feed = feeder(
        "raw_device_event", lambda stream: start_event_count_stream(store, stream)
    )
    feed(
        [
            make_event_row("1", "20260630", "Death"),
            make_event_row("2", "19920110", "Injury"),
        ]
    )
    feed(
        [make_event_row(None, "19920131", "Injury"), raw_row("null")],
        replay_last_batch=True,
    )
    assert set(row_counter(store.monthly_counts.current().drop("batch_id"))) == {
        (date(2026, 6, 1), "AAA", 1, 1, 0, 0),
        (date(1992, 1, 1), "AAA", 1, 0, 2, 0),
        (None, None, 0, 0, 0, 0),
    }


def test_enrichment_uses_min_text_per_segment_regardless_of_arrival_order(
    store, feeder, classifier
):
    def make_narrative_rows(text: str) -> list[dict]:
        return [raw_row(make_report("1", ("7", text)))]

    def get_label_counts() -> dict:
        return row_counter(store.all_enrichment(), "mdr_text_key", "failure_mode")

    feed = feeder(
        "raw_device_event",
        lambda stream: start_enrichment_stream(store, stream, classifier),
    )
    feed(make_narrative_rows("m: nothing seen"))
    assert get_label_counts() == {("7", "No Clear Failure"): 1}
    feed(make_narrative_rows("a: it was dropped"))
    feed(make_narrative_rows("z: nothing seen"), replay_last_batch=True)
    assert get_label_counts() == {("7", "Use Error"): 1}
    assert store.streamed_enrichment.read().count() == 2
