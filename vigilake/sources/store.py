"""Storage layout for all tables that the jobs maintain, under one root directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.names import EVENTS, PARTITION_COLUMN, PARTITION_ID, REPORT_KEY, TEXT_KEY
from vigilake.session import apply_defaults, new_scratch_path
from vigilake.sources import schemas
from vigilake.sources.tables import Journal, PartitionedTable, Table


class Store:
    """The raw, curated, search and analytics layers. Each table supports one writer at a time.

    Opening a store calls ``apply_defaults`` on its session.
    """

    def __init__(self, spark: SparkSession, root: str):
        if not str(root).strip("/ "):
            raise ValueError("a store needs a folder of its own")
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")

        self.raw = self.partitioned("raw/device_event", schemas.RAW)
        self.quarantine = self.table("raw/quarantine", schemas.QUARANTINE)
        self.manifest_history = self.table(
            "raw/manifest_history", schemas.MANIFEST_HISTORY
        )
        self.manifest_pages = self.table(
            "raw/manifest_pages", f"{schemas.MANIFEST_PAGES}, recorded_at timestamp_ntz"
        )

        self.curated = {
            name: self.partitioned(f"curated/{name}", ddl)
            for name, ddl in schemas.STAR.items()
        }
        self.delivered_lines = self.partitioned(
            "curated/delivered_lines", schemas.DELIVERED_LINES
        )
        self.delivered_events = self.partitioned(
            "curated/delivered_events", schemas.STAR[EVENTS]
        )

        self.documents = self.partitioned("search/documents", schemas.DOCUMENTS)
        self.postings = self.partitioned("search/postings", schemas.POSTINGS, "term")
        self.indexed_keys = self.table("search/indexed_keys", schemas.INDEXED_KEYS)
        self.corpus_totals = self.table("search/corpus_totals", schemas.CORPUS_TOTALS)
        self.encoder = self.table("search/encoder", schemas.ENCODER)
        self.vectors = self.partitioned("search/vectors", schemas.VECTORS)
        self.embedding_check = self.table(
            "search/embedding_check", schemas.EMBEDDING_CHECK
        )
        self.concept_encoder = self.table("search/concept_encoder", schemas.ENCODER)
        self.wording_encoder = self.table("search/wording_encoder", schemas.ENCODER)
        self.meaning_cells = self.table("search/meaning_cells", schemas.CELLS)
        self.meanings = self.partitioned(
            "search/meanings", schemas.SEMANTIC_DOCUMENTS, "cell"
        )
        self.model_vectors = self.table(
            "search/model_vectors", schemas.MODEL_VECTORS, "model"
        )
        self.cells = self.table("search/cells", schemas.CELLS)
        self.cell_vectors = self.table(
            "search/cell_vectors", schemas.CELL_VECTORS, "cell"
        )

        self.event_star = self.table(
            "analytics/event_star",
            schemas.EVENT_STAR,
            "report_year",
            sort_by=["product_code"],
        )
        self.enrichment = self.table("analytics/event_enrichment", schemas.ENRICHMENT)
        self.retired_labels = self.table(
            "analytics/retired_labels", schemas.RETIRED_LABELS
        )
        self.text_digests = self.partitioned(
            "analytics/text_digests", schemas.TEXT_DIGESTS
        )
        self.monitor_results = self.table(
            "analytics/monitor_results", schemas.MONITOR_RESULTS
        )
        self.models = self.table("analytics/models", schemas.MODELS)
        self.theme_centres = self.table(
            "analytics/theme_centres", schemas.THEME_CENTROIDS
        )
        self.problem_summaries = self.partitioned(
            "analytics/problem_summaries", schemas.PROBLEM_SUMMARIES
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    @cached_property
    def resolved(self) -> "Store":
        """A nested store that holds only the current version of each report."""
        return Store(self.spark, self.path("resolved"))

    @cached_property
    def ledger(self) -> Journal:
        """The latest load outcome for each partition."""
        latest_first = [F.desc("load_ts"), F.desc_nulls_last("outcome_id")]
        path = self.path("raw/load_control")
        return Journal(
            self.spark, path, schemas.LOAD_OUTCOMES, [PARTITION_ID], latest_first
        )

    @cached_property
    def rejected_deliveries(self) -> Journal:
        """Staged deliveries that failed to load, with the rejection reason."""
        path = self.path("raw/rejected_deliveries")
        keys = [PARTITION_ID, "export_date"]
        return Journal(
            self.spark, path, schemas.REJECTED_DELIVERIES, keys, [F.desc("rejected_at")]
        )

    @cached_property
    def streamed_enrichment(self) -> Journal:
        """Labels from the streaming job, with narrative text as the tiebreaker for duplicate keys."""
        path = self.path("analytics/streamed_enrichment")
        ddl = f"{schemas.ENRICHMENT}, narrative_text string"
        return Journal(
            self.spark, path, ddl, [TEXT_KEY], ["narrative_text", REPORT_KEY]
        )

    @cached_property
    def monthly_counts(self) -> Journal:
        """Running report counts per month and product code."""
        path = self.path("analytics/monthly_counts")
        keys = ["month_start", "product_code"]
        return Journal(
            self.spark, path, schemas.MONTHLY_COUNTS, keys, [F.desc("batch_id")]
        )

    @cached_property
    def followed_loads(self) -> Journal:
        """The latest load that the curation stream has processed for each partition."""
        path = self.path("progress/followed_loads")
        return Journal(
            self.spark,
            path,
            schemas.PROCESSED_LOADS,
            [PARTITION_COLUMN],
            [F.desc("load_ts")],
        )

    def all_enrichment(self) -> DataFrame:
        """Return the union of batch and streaming labels, excluding retired ones."""
        labels = self.enrichment.read()
        if self.streamed_enrichment.exists():
            labels = labels.unionByName(
                self.streamed_enrichment.current().drop("narrative_text")
            )
        if self.retired_labels.exists():
            retired = self.retired_labels.read()
            labels = labels.join(retired, retired.columns, "left_anti").select(
                labels.columns
            )
        return labels

    def progress(self, consumer: str) -> Journal:
        """Return the journal of source partition versions that a derived layer was last built from."""
        path = self.path(f"progress/{consumer}")
        return Journal(
            self.spark,
            path,
            schemas.PROGRESS,
            [PARTITION_COLUMN],
            [F.desc("recorded_at")],
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, ddl: str, *partition_by: str, sort_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, self.path(name), ddl, partition_by, sort_by)

    def partitioned(self, name: str, ddl: str, *sort_by: str) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), ddl, sort_by)
