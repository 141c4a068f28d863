"""Classify narrative segments by weighted cue phrases and extract named fields from their text."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.frames import first_per_key, skew_aware_join, materialize, iter_batches
from vigilake.functions.text import is_description
from vigilake.names import REPORT_KEY, TEXT_KEY

# Labels per taxonomy, in tie-break order. The last label is the fallback.
TAXONOMIES = {
    "failure_mode": (
        "Device Malfunction",
        "Use Error",
        "Material or Component Failure",
        "Software or Connectivity",
        "Packaging or Sterility",
        "Patient Injury",
        "No Clear Failure",
    ),
    "severity_bucket": ("Death", "Serious Injury", "Malfunction Only", "Unclear"),
}

# The first capture group of each pattern is the field value.
FIELD_PATTERNS = {
    "lot_number": r"(?:^|[^A-Z])LOT (?:NUMBER |#)?([A-Z][0-9]+)",
    "error_code": r"ERROR CODE ([A-Z][0-9]+)",
    "time_in_use": r"AFTER ([0-9]+ (?:HOUR|DAY|WEEK|MONTH)S?)",
}

# Maximum cues per batch. Each batch is sent to the tasks as data, via a scalar subquery.
CUES_PER_PAGE = 10_000

# Minimum quote length and maximum context on each side of the cue, in characters.
MIN_QUOTE_LENGTH = 20
QUOTE_CONTEXT_CHARS = 150

# A callable that adds one column per taxonomy to a DataFrame with a ``narrative_text`` column.
Classifier = Callable[[DataFrame], DataFrame]


class CueClassifier:
    """Scores each label by summing the weights of its cues found in the text, ignoring case."""

    def __init__(self, label_cues: DataFrame):
        rules = (
            label_cues.select("taxonomy", "label_name", "weight", "cue")
            .dropna()
            .distinct()
        )
        rules = materialize(rules.select(F.struct("*").alias("rule")))
        lowercase_rules = F.collect_list(
            F.col("rule").withField("cue", F.lower("rule.cue"))
        )
        batches = list(iter_batches(rules, "rule", CUES_PER_PAGE)) or [rules]
        self._pages = [batch.agg(lowercase_rules) for batch in batches]

    def __call__(self, segments: DataFrame) -> DataFrame:
        return self._labelled(segments).drop("_lowered", "_found")

    def with_quotes(self, segments: DataFrame) -> DataFrame:
        """Add the labels and a ``quote`` of the text around the failure mode's top-weighted cue.

        The quote is null if no matched cue has a positive weight for that failure mode.
        """

        def supports_failure_mode(rule: Column) -> Column:
            matches_label = rule["label_name"] == F.col("failure_mode")
            return (
                (rule["taxonomy"] == "failure_mode")
                & matches_label
                & (rule["weight"] > 0)
            )

        top_cue = F.array_max(F.filter("_found", supports_failure_mode))
        labelled = self._labelled(segments).withColumn("_cue", top_cue)
        quote = _extract_quote(
            F.col("_cue.cue"), F.col("narrative_text"), F.col("_lowered")
        )
        return labelled.withColumn("quote", quote).drop("_lowered", "_found", "_cue")

    def _labelled(self, segments: DataFrame) -> DataFrame:
        batch_cols = {
            f"_page{index}": batch.scalar() for index, batch in enumerate(self._pages)
        }

        def match_cues(text: Column) -> Column:
            return F.concat(
                *[
                    F.filter(name, lambda rule: text.contains(rule["cue"]))
                    for name in batch_cols
                ]
            )

        # Bind the text to a lambda variable so it is lower-cased once rather than once per cue.
        matched_cues = F.transform(F.array("_lowered"), match_cues)[0]
        return (
            segments.withColumns({"_lowered": F.lower("narrative_text"), **batch_cols})
            .withColumn("_found", matched_cues)
            .withColumns({taxonomy: _best_label(taxonomy) for taxonomy in TAXONOMIES})
            .drop(*batch_cols)
        )


def _best_label(taxonomy: str) -> Column:
    def score_label(label: str) -> Column:
        def add_weight(acc: Column, rule: Column) -> Column:
            matches_label = (rule["taxonomy"] == taxonomy) & (
                rule["label_name"] == label
            )
            return acc + F.when(matches_label, rule["weight"]).otherwise(0)

        return F.aggregate("_found", F.lit(0).cast("bigint"), add_weight)

    labels = TAXONOMIES[taxonomy]
    # List the fallback first with a score of 0, so only a positive score can outrank it.
    candidates = [
        (F.lit(0), labels[-1]),
        *((score_label(name), name) for name in labels),
    ]
    ranked = [
        F.struct(
            score.cast("bigint").alias("score"),
            F.lit(-position).alias("precedence"),
            F.lit(name).alias("label"),
        )
        for position, (score, name) in enumerate(candidates)
    ]
    return F.greatest(*ranked)["label"]


def _extract_quote(cue: Column, text: Column, lowercase_text: Column) -> Column:
    """Extract the sentence containing a cue, or the full context window if it is too short."""
    # Only U+0130 lower-cases to two characters. Double it to keep offsets aligned in both texts.
    single, doubled = F.lit("İ"), F.lit("İİ")
    aligned = F.replace(text, single, doubled)
    cue_start = F.position(cue, lowercase_text)
    before = F.right(F.left(aligned, cue_start - 1), F.lit(QUOTE_CONTEXT_CHARS))
    cue_text = aligned.substr(cue_start, F.length(cue))
    after = aligned.substr(cue_start + F.length(cue), F.lit(QUOTE_CONTEXT_CHARS))
    sentence = F.concat(
        F.regexp_replace(before, r"(?s)^.*[.!?]\s+", ""),
        cue_text,
        F.regexp_replace(after, r"(?s)(?<=[.!?])\s.*", ""),
    )
    quote = F.when(
        F.length(F.replace(sentence, doubled, single)) >= MIN_QUOTE_LENGTH, sentence
    )
    return F.replace(
        quote.otherwise(F.concat(before, cue_text, after)), doubled, single
    )


def extract_fields(
    segments: DataFrame, patterns: Mapping[str, str] = FIELD_PATTERNS
) -> DataFrame:
    """Return one row per segment and matching pattern, ignoring ASCII case."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.upper(F.regexp_extract("narrative_text", f"(?i){pattern}", 1)).alias(
                "field_value"
            ),
        )
        for name, pattern in patterns.items()
    ]
    fields = segments.select(TEXT_KEY, REPORT_KEY, F.inline(F.array(*field_structs)))
    return fields.where(F.col("field_value") != "")


def filter_keyed_descriptions(narratives: DataFrame) -> DataFrame:
    """Return the event descriptions with non-null text and report keys."""
    return narratives.where(is_description()).dropna(subset=[TEXT_KEY, REPORT_KEY])


def deduplicate_segments(descriptions: DataFrame) -> DataFrame:
    """Deduplicate by text key, keeping the first row ordered by text and then report key."""
    segments = descriptions.select(TEXT_KEY, REPORT_KEY, "narrative_text")
    return first_per_key(segments, [TEXT_KEY], ["narrative_text", REPORT_KEY])


def find_pending_descriptions(
    narratives: DataFrame, enrichment: DataFrame
) -> DataFrame:
    """Return the descriptions with non-null keys that have not been enriched yet."""
    enriched_keys = enrichment.select(TEXT_KEY).distinct()
    return skew_aware_join(
        filter_keyed_descriptions(narratives), enriched_keys, TEXT_KEY, "left_anti"
    )
