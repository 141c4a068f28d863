"""Load archives as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilake.frames import first_per_key, materialize
from vigilake.operators.worklist import plan_load
from vigilake.plans.ingest import load_files, record_manifests
from vigilake.sources import manifest
from vigilake.sources.archives import RecordedArchives
from vigilake.sources.store import Store
from vigilake.streaming import runner


def load_archive_batch(store: Store, files: DataFrame, responses: DataFrame) -> None:
    """Load the batch's archives that are listed in ``files``, using the latest response per URL.

    Deduplication uses only ``file_url`` and ``arrival``, so it does not shuffle archive content.
    """
    response_key = ("file_url", "arrival")
    latest_keys = first_per_key(
        responses.select(*response_key), ["file_url"], [F.desc("arrival")]
    )
    load_plan = plan_load(files.join(latest_keys, "file_url"), store.ledger.current())
    load_files(store, load_plan, RecordedArchives(responses, response_key, spread=True))


def start_archive_stream(
    store: Store,
    archives: DataFrame,
    manifest_pages: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the raw table and ledger from a file stream of HTTP responses.

    The manifest is read once at startup; restart the stream to pick up a newer one.
    """
    record_manifests(store, manifest.latest_capture(manifest_pages))
    files = materialize(manifest.list_current_files(manifest_pages))
    order_fields = ("file_modification_time", "file_path", "row_index")
    responses = archives.withColumn(
        "arrival", F.struct(*(f"_metadata.{name}" for name in order_fields))
    )
    return runner.start(
        store,
        "archives",
        responses,
        lambda batch, _: load_archive_batch(store, files, batch),
        every,
    )
