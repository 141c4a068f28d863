"""Naive in-memory reference implementations of the queries that read archives."""

import io
import json
import re
import zipfile
from collections import defaultdict

from tests.support import CAPTURED_AT, read_input_rows, run_statement
from vigilake.names import STAR_TABLES

# Error wording is not compared; this placeholder only requires that a message is present.
ERROR_PLACEHOLDER = "some error"


def parse_archive(response: dict | None) -> tuple[str, list]:
    if not response or response["http_status"] >= 400 or response["content"] is None:
        return "download_failed", []
    try:
        archive = zipfile.ZipFile(io.BytesIO(response["content"]))
        json_names = [
            name for name in archive.namelist() if name.lower().endswith(".json")
        ]
        if not json_names:
            return "no_json_member", []
        document = json.loads(archive.read(json_names[0]).decode())
    except zipfile.BadZipFile:
        return "bad_zip", []
    except ValueError:
        return "bad_json", []
    results = document.get("results")
    return "ok", results if isinstance(results, list) else []


def get_field_text(report, name: str):
    value = report.get(name) if isinstance(report, dict) else None
    return value if value is None or isinstance(value, str) else json.dumps(value)


def try_parse_json(payload: str):
    try:
        return json.loads(payload)
    except ValueError:
        return payload


def canonicalize_json(payload: str) -> str:
    return json.dumps(try_parse_json(payload), sort_keys=True)


def select_columns(rows, columns: str) -> list[dict]:
    return [{name: row[name] for name in columns.split()} for row in rows]


class ReferenceLoader:
    """In-memory loader that holds the raw table and the ledger as dicts keyed by partition ID."""

    def __init__(self, data_dir: str, empty: bool = False):
        self.data_dir = data_dir
        self.raw = defaultdict(list)
        self.ledger = {}
        responses = {
            row["file_url"]: row for row in read_input_rows(data_dir, "report_archives")
        }
        worklist = {
            row["partition_id"]: row for row in run_statement("load_worklist", data_dir)
        }
        self.files = sorted(
            run_statement("manifest_files", data_dir), key=lambda file: file["ordinal"]
        )
        for file in self.files:
            file["outcome"], file["reports"] = parse_archive(
                responses.get(file["file_url"])
            )
            file |= worklist[file["partition_id"]] | {
                "answered": file["file_url"] in responses
            }
        if not empty:
            self.ledger = {
                row["partition_id"]: row
                for row in read_input_rows(data_dir, "load_control")
            }
            for row in read_input_rows(data_dir, "raw_device_event"):
                self.raw[row["_partition"]].append(row)

    def load(self, predicate=lambda file: True) -> list[dict]:
        selected_files = [file for file in self.files if predicate(file)]
        for file in selected_files:
            partition, is_valid = file["partition_id"], file["outcome"] == "ok"
            if is_valid:
                self.raw[partition] = [
                    {
                        "report_key": get_field_text(report, "mdr_report_key"),
                        "payload": json.dumps(report),
                        "_partition": partition,
                        "_export_date": file["export_date"],
                        "_src_file": file["file_url"].split("/")[-1],
                        "_loaded_at": CAPTURED_AT,
                    }
                    for report in file["reports"]
                ]
            self.ledger[partition] = file | {
                "loaded_records": len(file["reports"]),
                "status": "LOADED" if is_valid else "FAILED",
                "error_message": None if is_valid else ERROR_PLACEHOLDER,
            }
        return [self.ledger[file["partition_id"]] for file in selected_files]

    def raw_rows(self) -> list[dict]:
        return [row for rows in self.raw.values() for row in rows]

    def state(self) -> list[dict]:
        return [
            row
            | {"raw_rows": len(self.raw[partition])}
            | {
                "distinct_keys": len(
                    {raw["report_key"] for raw in self.raw[partition]} - {None}
                )
            }
            for partition, row in self.ledger.items()
        ]

    def size_of(self, statement: str) -> int:
        return len(
            run_statement(statement, self.data_dir, raw_device_event=self.raw_rows())
        )

    def latest_capture(self) -> dict:
        snapshots = run_statement("manifest_snapshots", self.data_dir)
        return max(snapshots, key=lambda row: row["captured_at"], default={})


def _summarize_results(results: list[dict], row_count_column: str) -> dict:
    return {
        "partitions_loaded": sum(row["status"] == "LOADED" for row in results),
        "partitions_failed": sum(row["status"] == "FAILED" for row in results),
        row_count_column: sum(row["loaded_records"] for row in results),
    }


def archive_validation(data_dir):
    files = ReferenceLoader(data_dir).files
    for file in files:
        file["record_count"] = len(file["reports"])
        count_matches = file["record_count"] == file["manifest_records"]
        file["count_matches"] = count_matches if file["outcome"] == "ok" else None
    return select_columns(
        files, "partition_id outcome record_count manifest_records count_matches"
    )


def archive_records(data_dir):
    return [
        {
            "partition_id": file["partition_id"],
            "line_no": line_no,
            "report_key": get_field_text(report, "mdr_report_key"),
            "report_number": get_field_text(report, "report_number"),
            "date_received": get_field_text(report, "date_received"),
            "payload": json.dumps(report, sort_keys=True),
        }
        for file in ReferenceLoader(data_dir).files
        for line_no, report in enumerate(file["reports"], start=1)
    ]


def late_report_changes(data_dir):
    loader = ReferenceLoader(data_dir)
    payloads = defaultdict(lambda: ([], []))
    rows_before = loader.raw_rows()
    loader.load(lambda file: loader.raw[file["partition_id"]])
    for version, rows in enumerate((rows_before, loader.raw_rows())):
        for row in rows:
            payloads[row["_partition"], row["report_key"]][version].append(
                canonicalize_json(row["payload"])
            )
    return [
        {
            "partition_id": partition,
            "report_key": key,
            "change": "amended" if old and new else "added" if new else "withdrawn",
            "rows_before": len(old),
            "rows_after": len(new),
        }
        for (partition, key), (old, new) in payloads.items()
        if key is not None and set(old) != set(new)
    ]


def ingest_backfill(data_dir):
    loader = ReferenceLoader(data_dir)
    loader.load(lambda file: file["in_backfill"])
    columns = "partition_id file_url manifest_records loaded_records export_date status"
    return select_columns(loader.state(), f"{columns} error_message raw_rows")


def ingest_weekly_sync(data_dir):
    loader = ReferenceLoader(data_dir)
    loader.load(lambda file: file["in_sync"])
    rows = loader.raw_rows()
    return run_statement(
        "land_staged_files", data_dir, raw_device_event=rows, staged_lines=[]
    )


def ingest_scoped_first_load(data_dir):
    loader = ReferenceLoader(data_dir, empty=True)
    loader.load(
        lambda file: re.match(r"all_other|(201[6-9]|20[2-9]\d)q", file["partition_id"])
    )
    return select_columns(
        loader.state(), "partition_id status loaded_records distinct_keys"
    )


def ingest_capped_run(data_dir):
    loader = ReferenceLoader(data_dir)
    pending = [
        f
        for f in loader.files
        if f["in_sync"] and re.match("202[1-5]q", f["partition_id"])
    ]
    results = loader.load(lambda file: file in pending[:6])
    snapshot = loader.latest_capture()
    failed = [row["partition_id"] for row in results if row["status"] == "FAILED"]
    return [
        {
            "mode": "SYNC",
            "export_date": snapshot.get("export_date"),
            "manifest_total_records": snapshot.get("total_records"),
            "partitions_in_scope": len(results),
            **_summarize_results(results, "rows_loaded"),
            "failed_partitions": failed,
            "errors": [ERROR_PLACEHOLDER] * len(failed),
        }
    ]


def repair_partitions(data_dir):
    loader = ReferenceLoader(data_dir)
    mismatched = {
        row["partition_id"]: row
        for row in loader.state()
        if row["status"] == "LOADED" and row["loaded_records"] != row["raw_rows"]
    }
    for partition in mismatched:
        loader.ledger[partition]["status"] = "PENDING"
    loader.load(lambda file: file["partition_id"] in mismatched)
    return [
        {
            "partition_id": after["partition_id"],
            "ledger_before": before["loaded_records"],
            "raw_before": before["raw_rows"],
            "status": after["status"],
            "ledger_after": after["loaded_records"],
            "raw_after": after["raw_rows"],
        }
        for after in loader.state()
        if (before := mismatched.get(after["partition_id"]))
    ]


def first_deployment(data_dir):
    loader = ReferenceLoader(data_dir, empty=True)
    results = loader.load()
    count_columns = [
        "fact_rows",
        "device_rows",
        "segment_rows",
        "patient_rows",
        "problem_rows",
    ]
    return [
        {
            "manifest_total": loader.latest_capture().get("total_records"),
            **_summarize_results(results, "ledger_rows"),
            "raw_rows": len(loader.raw_rows()),
            **{
                name: loader.size_of(table)
                for name, table in zip(count_columns, STAR_TABLES)
            },
            "indexed_documents": loader.size_of("search_documents"),
            "enriched_rows": loader.size_of("enrich_sample"),
        }
    ]


def weekly_update(data_dir):
    def get_narratives() -> set[tuple]:
        segments = run_statement(
            "event_narrative", data_dir, raw_device_event=loader.raw_rows()
        )
        return {
            (segment["mdr_text_key"], segment["narrative_text"]) for segment in segments
        }

    loader = ReferenceLoader(data_dir)
    labels = read_input_rows(data_dir, "event_enrichment")
    narratives_before = get_narratives()
    summary = _summarize_results(
        loader.load(lambda file: file["in_sync"]), "rows_loaded"
    )
    stale_keys = {key for key, _ in narratives_before - get_narratives()} - {None}
    valid_labels = [
        label for label in labels if label["mdr_text_key"] not in stale_keys
    ]
    overrides = {
        "raw_device_event": loader.raw_rows(),
        "event_enrichment": valid_labels,
    }
    return [
        {
            **summary,
            "partitions_curated": summary["partitions_loaded"],
            "labels_retired": len(labels) - len(valid_labels),
            "segments_enriched": len(
                run_statement("pending_labels", data_dir, **overrides)
            ),
            "partitions_indexed": summary["partitions_loaded"],
            "indexed_documents": loader.size_of("search_documents"),
        }
    ]


def resolve_report_versions(data_dir):
    sort_columns = "_export_date", "_loaded_at", "_partition", "payload", "_src_file"
    rows = read_input_rows(data_dir, "raw_device_event")
    latest_by_key = {}
    for row in sorted(
        rows, key=lambda row: [row[name] for name in sort_columns], reverse=True
    ):
        report = try_parse_json(row["payload"])
        latest = latest_by_key.setdefault(row["report_key"], row)
        segments = report.get("mdr_text") if isinstance(report, dict) else None
        row["event_type"] = get_field_text(report, "event_type")
        row["text_count"] = len(segments) if isinstance(segments, list) else 0
        if row["report_key"] is None:
            row |= {"status": "no_key", "current_partition": None}
        else:
            duplicate_status = (
                "copy" if row["payload"] == latest["payload"] else "superseded"
            )
            row["status"] = "current" if row is latest else duplicate_status
            row["current_partition"] = latest["_partition"]
    return select_columns(
        rows,
        "report_key _partition _export_date event_type text_count status current_partition",
    )


def search_index_refresh(data_dir):
    landed_rows = run_statement("reports_after_landing", data_dir)
    new_raw = [row | {"payload": row["report"] or ""} for row in landed_rows]
    indexes = {
        "before": run_statement("search_index_build", data_dir),
        "after": run_statement(
            "search_index_build", data_dir, raw_device_event=new_raw
        ),
    }
    zero_counts = {
        f"{metric}_{phase}": 0
        for metric in ("documents", "occurrences")
        for phase in indexes
    }
    counts_by_term = {}
    for phase, rows in indexes.items():
        for row in rows:
            counts = counts_by_term.setdefault(
                row["term"], {"term": row["term"], **zero_counts}
            )
            counts[f"documents_{phase}"] = row["document_count"]
            counts[f"occurrences_{phase}"] = row["occurrence_count"]
    return list(counts_by_term.values())


EXPECTED = {
    job.__name__: job
    for job in (
        archive_validation,
        archive_records,
        late_report_changes,
        ingest_backfill,
        ingest_weekly_sync,
        ingest_scoped_first_load,
        ingest_capped_run,
        repair_partitions,
        first_deployment,
        weekly_update,
        resolve_report_versions,
        search_index_refresh,
    )
}


def normalize_errors_and_payloads(rows: list[dict]) -> list[dict]:
    """Replace error messages with the placeholder and canonicalize JSON payloads, in place."""
    for row in rows:
        if "payload" in row:
            assert "\n" not in row["payload"]
            row["payload"] = canonicalize_json(row["payload"])
        if row.get("error_message"):
            row["error_message"] = ERROR_PLACEHOLDER
        if "errors" in row:
            row["errors"] = [error and ERROR_PLACEHOLDER for error in row["errors"]]
    return rows
