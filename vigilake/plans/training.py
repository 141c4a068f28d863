"""Train, persist and evaluate classification models for event descriptions."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import materialize
from vigilake.functions.casts import utc_timestamp
from vigilake.operators.classify import TAXONOMIES, Classifier, CueClassifier
from vigilake.operators.learning import (
    LabelModel,
    ModelClassifier,
    evaluate_predictions,
    build_labelled_dataset,
)
from vigilake.sources import schemas
from vigilake.sources.store import Store

logger = logging.getLogger(__name__)


def train_model(
    store: Store,
    documents: DataFrame,
    enrichment: DataFrame,
    taxonomy: str,
    test_from: datetime,
) -> DataFrame:
    """Train on labels assigned before ``test_from`` and return predictions for all descriptions.

    The model is saved to a new directory and reloaded before inference. It is then registered in
    ``store.models`` with its accuracy and confusion matrix counts on the test split.
    """
    if taxonomy not in TAXONOMIES:
        raise ValueError(
            f"unknown taxonomy {taxonomy!r}; choose from {', '.join(TAXONOMIES)}"
        )
    dataset = materialize(
        build_labelled_dataset(documents, enrichment, taxonomy, test_from)
    )
    model_dir = f"models/{taxonomy}-{uuid.uuid4().hex}"
    LabelModel.fit(dataset.where(F.col("split") == "train"), taxonomy).save(
        store.path(model_dir)
    )
    model = LabelModel.load(store.path(model_dir), taxonomy)

    test_metrics = materialize(
        evaluate_predictions(model.predict(dataset.where(F.col("split") == "test")))
    )
    metadata = {
        "taxonomy": F.lit(taxonomy),
        "folder": F.lit(model_dir),
        "trained_at": utc_timestamp(),
    }
    store.models.append(test_metrics.withColumns(metadata))
    logger.info(
        "Test results for %s: %s", taxonomy, test_metrics.first().asDict(recursive=True)
    )
    return model.predict(dataset).drop("narrative_text")


def load_model_classifier(store: Store) -> ModelClassifier:
    """Load the latest model for each taxonomy and combine them into one classifier."""
    models = []
    for taxonomy in TAXONOMIES:
        entries = store.models.read().where(F.col("taxonomy") == taxonomy)
        if (latest := entries.orderBy(F.desc("trained_at")).first()) is None:
            raise ValueError(f"the store has no {taxonomy} model; train one first")
        models.append(LabelModel.load(store.path(latest.folder), taxonomy))
    return ModelClassifier(*models)


def choose_classifier(store: Store, cues_path: str | None) -> Classifier:
    """Build a classifier from the Parquet cue phrase table if given, else from stored models."""
    if cues_path:
        return CueClassifier(
            store.spark.read.schema(schemas.LABEL_CUES).parquet(cues_path)
        )
    return load_model_classifier(store)
