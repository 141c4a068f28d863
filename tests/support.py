"""Helpers for building test inputs and comparing results. All reports are synthetic."""

import io
import json
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from vigilake.frames import create_local_df
from vigilake.names import DESCRIPTION_TEXT_TYPE
from vigilake.queries import statements
from vigilake.sources import schemas
from vigilake.sources.inputs import INPUT_SCHEMAS

EXPORT_DATE = date(2026, 7, 20)
CAPTURED_AT = datetime(2026, 7, 21, 12)


def make_report(key, *descriptions, **fields) -> dict:
    """Build a report. Each description is a (text key, text) pair."""
    segments = [
        {"mdr_text_key": k, "text_type_code": DESCRIPTION_TEXT_TYPE, "text": t}
        for k, t in descriptions
    ]
    return {"mdr_report_key": key, "mdr_text": segments, **fields}


def device(brand, sequence="1", **fields) -> dict:
    return {"device_sequence_number": sequence, "brand_name": brand, **fields}


def raw_row(payload, partition="2024q1-0001", **columns) -> dict:
    """Build a raw row from a report dict, or from a string used verbatim as the payload."""
    is_text = isinstance(payload, str)
    return {
        "report_key": None if is_text else payload.get("mdr_report_key"),
        "payload": payload if is_text else json.dumps(payload),
        "_partition": partition,
        "_export_date": EXPORT_DATE,
        "_src_file": "made-up.json.zip",
        "_loaded_at": CAPTURED_AT,
        **columns,
    }


def make_raw_df(spark, reports: Iterable, partition="2024q1-0001") -> DataFrame:
    return create_local_df(
        spark, [raw_row(report, partition) for report in reports], schemas.RAW
    )


def overwrite_raw_partitions(store, **partitions: list) -> None:
    """Overwrite each named raw partition with its reports. An empty list clears the partition."""
    rows = [
        raw_row(report, name)
        for name, reports in partitions.items()
        for report in reports
    ]
    empty_partitions = [
        {"_partition": name} for name, reports in partitions.items() if not reports
    ]
    store.raw.replace_partitions(
        create_local_df(store.spark, rows, schemas.RAW),
        create_local_df(store.spark, empty_partitions, "_partition string"),
    )


def make_zip(
    members: dict[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_archive(reports: list, **json_kwargs) -> bytes:
    document = {"meta": {"results": [{"decoy": 1}]}, "results": reports}
    return make_zip({"reports.json": json.dumps(document, **json_kwargs)})


def partition_url(partition: str, base_url="https://bulk.example") -> str:
    quarter, part_number = partition.rsplit("-", 1)
    return (
        f"{base_url}/device/event/{quarter}/device-event-{part_number}-of-0009.json.zip"
    )


def make_manifest_page(
    entries: list, page_id=1, captured_at=CAPTURED_AT, export=EXPORT_DATE, total=0
) -> dict:
    endpoint = {
        "export_date": str(export),
        "total_records": total,
        "partitions": entries,
    }
    manifest_json = json.dumps({"results": {"device": {"event": endpoint}}})
    return {
        "page_id": page_id,
        "captured_at": captured_at,
        "raw_manifest": manifest_json,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema."""
    columns_ddl = (
        INPUT_SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("binary", "blob")
        .replace("array<float>", "float[]")
        .replace("array<struct<", "struct(")
        .replace(">>", ")[]")
        .replace(":", "")
    )
    with duckdb.connect() as conn:
        conn.sql(f"CREATE TABLE typed ({columns_ddl})")
        return pa.Table.from_pylist(rows, conn.table("typed").to_arrow_table().schema)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **overrides: list[dict]) -> list[dict]:
    """Run SQL in DuckDB against the input tables in `data_dir`, with optional table overrides."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            if name in overrides:
                conn.register(name, make_arrow_table(name, overrides[name]))
            else:
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


load_statement_sql = cache(statements.load)


def run_statement(name: str, data_dir: str, **overrides: list[dict]) -> list[dict]:
    """Run one of the library's SQL statements by name and return its rows."""
    return run_sql(load_statement_sql()[name], data_dir, **overrides)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count rows by `columns` (default: all). Keys are tuples, or scalars if one column is given."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal, ignoring row order and allowing for floating-point error."""

    def sort_key(row: dict) -> tuple:
        floats = [value for value in row.values() if isinstance(value, float)]
        return (
            repr([value for value in row.values() if not isinstance(value, float)]),
            floats,
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }


def list_data_files(path: str) -> set[str]:
    """Recursively list the data files in a directory. Rewritten files get new names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
