"""Classify new event descriptions as their reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilake.frames import (
    broadcast_if_small,
    first_per_key,
    materialize,
    union_by_name,
)
from vigilake.names import NARRATIVES, TEXT_KEY
from vigilake.operators.classify import (
    Classifier,
    filter_keyed_descriptions,
    deduplicate_segments,
)
from vigilake.operators.curate import curate_table
from vigilake.plans.enrichment import label
from vigilake.sources.store import Store
from vigilake.streaming import runner


def enrich_description_batch(
    store: Store, classifier: Classifier, descriptions: DataFrame
) -> None:
    """Upsert labels for descriptions that are new or outrank the stored record for their key.

    The stored record takes precedence on ties, so a replayed batch appends nothing.
    """
    table = store.streamed_enrichment
    incoming = materialize(deduplicate_segments(descriptions))
    incoming_keys = broadcast_if_small(incoming.select(TEXT_KEY))
    # Labels are written in key order and new keys are mostly high, so this filter skips most files.
    in_key_range = F.col(TEXT_KEY).between(
        *incoming.agg(F.min(TEXT_KEY), F.max(TEXT_KEY)).first()
    )
    enrichment_labels, streamed_labels = (
        label_table.read()
        .where(in_key_range)
        .join(incoming_keys, TEXT_KEY, "left_semi")
        for label_table in (store.enrichment, table)
    )
    enriched_keys = enrichment_labels.select(TEXT_KEY).distinct()

    candidates = union_by_name(
        [incoming.join(enriched_keys, TEXT_KEY, "left_anti"), streamed_labels]
    )
    stored_first = F.asc_nulls_last("enriched_at")
    top_ranked = first_per_key(candidates, table.keys, [*table.order, stored_first])
    unlabelled = top_ranked.where(F.isnull("enriched_at")).select(incoming.columns)
    table.append(label(unlabelled.sortWithinPartitions(TEXT_KEY), classifier))


def start_enrichment_stream(
    store: Store,
    raw: DataFrame,
    classifier: Classifier,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``store.streamed_enrichment`` from raw rows."""
    descriptions = filter_keyed_descriptions(curate_table(raw, NARRATIVES))

    def process_batch(batch: DataFrame, _: int) -> None:
        enrich_description_batch(store, classifier, batch)

    return runner.start(
        store, "enrichment", descriptions, process_batch, trigger_interval
    )
