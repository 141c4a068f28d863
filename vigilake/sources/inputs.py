"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.session import apply_defaults
from vigilake.sources import schemas

INPUT_SCHEMAS = {
    "raw_device_event": schemas.RAW,
    "manifest_pages": schemas.MANIFEST_PAGES,
    "report_archives": schemas.ARCHIVES,
    "staged_lines": schemas.STAGED_LINES,
    "load_control": schemas.LEDGER,
    "load_outcomes": schemas.LOAD_OUTCOMES,
    "event_enrichment": schemas.ENRICHMENT,
    "narrative_embeddings": schemas.EMBEDDINGS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "label_cues": schemas.LABEL_CUES,
    "monitor_results": schemas.MONITOR_RESULTS,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Call ``apply_defaults`` on the session, then read an input table with its declared schema."""
    reader = apply_defaults(spark).read.schema(INPUT_SCHEMAS[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")
