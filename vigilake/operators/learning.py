"""Train classifiers on labelled segments and predict taxonomy labels from text alone."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.frames import first_per_key, create_local_df, materialize, union_by_name
from vigilake.functions.casts import utc_timestamp
from vigilake.functions.text import is_description, unigrams_and_bigrams
from vigilake.names import TEXT_KEY
from vigilake.operators.classify import TAXONOMIES

# N-grams are hashed into buckets; a bucket needs a minimum number of examples to become a feature.
PHRASE_BUCKETS = 1 << 18
MIN_PHRASE_EXAMPLES = 3

# Elastic net regularisation zeroes out the many n-grams that fit only a few mislabelled examples.
REGRESSION_SETTINGS = {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 15}


def build_labelled_dataset(
    documents: DataFrame, enrichment: DataFrame, taxonomy: str, test_start: datetime
) -> DataFrame:
    """Return descriptions with their latest ``given_label`` and a ``split`` by label timestamp."""
    enriched_at = F.col("enriched_at")
    labels = enrichment.select(
        TEXT_KEY, F.col(taxonomy).alias("given_label"), enriched_at
    ).dropna()
    labels = first_per_key(labels, [TEXT_KEY], [enriched_at.desc(), "given_label"])
    split = F.when(enriched_at.isNull(), "unlabelled")
    split = split.when(enriched_at < utc_timestamp(test_start), "train").otherwise(
        "test"
    )
    return (
        documents.where(is_description())
        .join(labels, TEXT_KEY, "left")
        .select(TEXT_KEY, "narrative_text", split.alias("split"), "given_label")
    )


def _build_feature_stages(num_examples: int) -> list:
    """Build the stages that hash ``phrases`` into binary ``features`` and drop rare features."""
    hashing_tf = partial(HashingTF, inputCol="phrases", binary=True)
    if not num_examples:
        return [hashing_tf(outputCol="features", numFeatures=1)]
    # A binary feature that is set in a fraction p of the rows has a variance of about p(1 - p).
    min_freq = (MIN_PHRASE_EXAMPLES - 0.5) / max(num_examples, 100)
    selector = VarianceThresholdSelector(
        featuresCol="buckets",
        outputCol="features",
        varianceThreshold=min_freq * (1 - min_freq),
    )
    return [hashing_tf(outputCol="buckets", numFeatures=PHRASE_BUCKETS), selector]


@dataclass(frozen=True)
class LabelModel:
    """Logistic regression text classifier with unigram and bigram features."""

    taxonomy: str
    stages: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame, taxonomy: str) -> "LabelModel":
        """Train a model on the ``narrative_text`` and ``given_label`` columns of ``examples``."""
        labels = list(TAXONOMIES[taxonomy])
        labelled_df = examples.where(F.col("given_label").isin(labels)).select(
            unigrams_and_bigrams(F.col("narrative_text")).alias("phrases"),
            (F.array_position(F.lit(labels), F.col("given_label")) - 1.0).alias(
                "label"
            ),
        )
        # One blank example per label smooths the priors, so unseen labels get nonzero probability.
        smoothing_df = create_local_df(
            examples.sparkSession,
            [{"phrases": [""], "label": float(index)} for index in range(len(labels))],
            "phrases array<string>, label double",
        )
        train_df = materialize(union_by_name([labelled_df, smoothing_df.coalesce(1)]))
        regression = LogisticRegression(family="multinomial", **REGRESSION_SETTINGS)
        stages = [*_build_feature_stages(train_df.count() - len(labels)), regression]
        return cls(taxonomy, Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, path: str, taxonomy: str) -> "LabelModel":
        return cls(taxonomy, PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.stages.write().save(path)

    def predict(self, segments: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``confidence`` columns, based on ``narrative_text``."""
        ngrams_df = segments.withColumn(
            "phrases", unigrams_and_bigrams(F.col("narrative_text"))
        )
        labels = F.lit(list(TAXONOMIES[self.taxonomy]))
        return self.stages.transform(ngrams_df).select(
            *segments.columns,
            labels[F.col("prediction").cast("int")].alias("predicted_label"),
            F.round(F.array_max(vector_to_array("probability")), 6).alias("confidence"),
        )


class ModelClassifier:
    """Adapter for using trained models instead of cue phrases in any enrichment job."""

    def __init__(self, *models: LabelModel):
        self.models = models

    def __call__(self, segments: DataFrame) -> DataFrame:
        for model in self.models:
            predictions = model.predict(segments).drop("confidence")
            segments = predictions.withColumnRenamed("predicted_label", model.taxonomy)
        return segments


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the accuracy and the confusion matrix."""
    actual = F.col("given_label")
    predicted = F.col("predicted_label")
    counts = predictions.groupBy(actual, predicted).agg(F.count("*").alias("segments"))
    correct_count = F.when(actual == predicted, F.col("segments")).otherwise(0)
    return counts.agg(
        F.try_divide(F.sum(correct_count), F.sum("segments")).alias("accuracy"),
        F.sort_array(F.collect_list(F.struct(*counts.columns))).alias("confusion"),
    )
