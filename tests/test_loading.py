"""Tests for raw table backfill, sync, failure and repair. Malformed inputs are synthetic."""

import gzip
import hashlib
import json
import random
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    EXPORT_DATE,
    make_archive,
    row_counter,
    make_manifest_page,
    make_report,
    partition_url,
)
from vigilake.frames import create_local_df
from vigilake.operators.quality import IntegrityError
from vigilake.sources import manifest, paths

A = "2015q1-0001"
B = "2021q2-0001"
C = "all_other-0001"
REPORTS_BY_PARTITION = {
    A: [make_report("1"), make_report("2")],
    B: [make_report("3", unlisted={"kept": "é"})],
    C: [],
}
NEXT_EXPORT_DATE = EXPORT_DATE + timedelta(days=7)


def keys(store) -> list[str]:
    return sorted(row_counter(store.raw.read(), "report_key").elements())


def get_partition_statuses(store) -> dict[str, str]:
    return dict(store.ledger.current().select("partition_id", "status").collect())


def test_temporary_folder_is_removed_on_failure(spark):
    with pytest.raises(InterruptedError), paths.temporary_folder(
        spark, "trial"
    ) as folder:
        spark.range(1).write.parquet(folder)
        raise InterruptedError
    assert not paths.exists(spark, folder)
    assert paths.exists(spark, folder.rpartition("/")[0])


@pytest.fixture
def mirror(spark, tmp_path):
    """Create a local mirror whose manifest lists two archives, only the first of which exists."""
    archive_path = Path(partition_url(A, str(tmp_path)))
    archive_path.parent.mkdir(parents=True)
    archive_path.write_bytes(make_archive(REPORTS_BY_PARTITION[A]))
    entries = [
        {"file": partition_url(partition, tmp_path.as_uri())} for partition in (A, B)
    ]
    (tmp_path / "manifest.json").write_text(make_manifest_page(entries)["raw_manifest"])
    return (
        manifest.capture_manifest(spark, str(tmp_path / "manifest.json")),
        archive_path,
    )
