"""Short extractive summaries of search hits, with citations.

Summaries contain only counts, quotes and citations supported by the hits. Collected arrays stay
small because each is bounded by the hits of a single request.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import first_per_key, materialize_for_join, materialize
from vigilake.functions.text import fill_blank_label
from vigilake.names import REPORT_KEY, TEXT_KEY
from vigilake.operators.classify import CueClassifier
from vigilake.operators.encoders import hashed_terms, problem_associations, with_terms
from vigilake.operators.notice import DISCLAIMER, with_disclaimer

NO_PATTERN_LABEL = "No recognised failure"
REDACTION_NOTE = "trade secrets or personal details were removed at the source"

# Minimum sum of term weights for a sentence to match a problem.
MIN_EVIDENCE_SCORE = 0.2


def _collect_sorted(sort_key: Column, item: Column) -> Column:
    """Collect a group's items into an array ordered by ``sort_key``."""
    return F.sort_array(
        F.collect_list(F.struct(sort_key.alias("at"), item.alias("item")))
    )["item"]


def _match_texts_to_problems(texts: DataFrame, associations: DataFrame) -> DataFrame:
    """Return each text's top-scoring ``problem``, if any, with the matched sentence as ``quote``."""
    sentences = F.split(
        F.trim(F.regexp_replace("narrative_text", r"\s+", " ")), r"(?<=[.!?]) "
    )
    matches = (
        texts.select(TEXT_KEY, F.explode(F.array_distinct(sentences)).alias("quote"))
        .withColumn("term", F.explode(hashed_terms(F.col("quote"))))
        .join(associations, "term")
        .groupBy(TEXT_KEY, "quote", F.col("device_problem").alias("problem"))
        .agg(F.round(F.sum("weight"), 6).alias("evidence"))
        .where(F.col("evidence") >= MIN_EVIDENCE_SCORE)
    )
    return first_per_key(matches, [TEXT_KEY], [F.desc("evidence"), "problem", "quote"])


def _group_hits_by_pattern(
    hits: DataFrame, documents: DataFrame, problems: DataFrame
) -> DataFrame:
    """Group each request's hits by problem, quoting the top-ranked hit and listing all reports."""
    texts = documents.join(
        materialize_for_join(hits.select(TEXT_KEY).distinct()), TEXT_KEY, "left_semi"
    )
    matches = _match_texts_to_problems(
        texts, problem_associations(with_terms(documents), problems)
    )
    labelled_hits = hits.join(matches, TEXT_KEY, "left").fillna(
        {"problem": NO_PATTERN_LABEL}
    )
    example = F.struct(
        "hit_rank",
        TEXT_KEY,
        REPORT_KEY,
        "report_number",
        "source_url",
        "redaction_flag",
        "quote",
    )
    report = F.struct(REPORT_KEY, "report_number", "event_type")
    distinct_reports = F.array_distinct(
        _collect_sorted(F.col("hit_rank"), report)
    ).alias("listed")
    groups = labelled_hits.groupBy("request_id", "problem").agg(
        F.min(example).alias("example"), distinct_reports
    )
    pattern = F.struct(
        "problem", F.size("listed").alias("reports"), "example.*", "listed"
    )
    sort_key = F.struct(-F.size("listed"), "example.hit_rank")
    return groups.groupBy("request_id").agg(
        _collect_sorted(sort_key, pattern).alias("patterns")
    )


def _format_pattern(pattern: Column) -> Column:
    def format_report(report: Column) -> Column:
        report_number = F.coalesce(report["report_number"], F.lit("without number"))
        event_type = F.coalesce(
            F.nullif(report["event_type"], F.lit("")), F.lit("(blank)")
        )
        return F.format_string(
            "%s (key %s, %s)", report_number, report[REPORT_KEY], event_type
        )

    citations = F.array_join(F.transform(pattern["listed"], format_report), ", ")
    quote = F.format_string(
        'For example: "%s" [key %s, segment %s%s].',
        pattern["quote"],
        pattern[REPORT_KEY],
        pattern[TEXT_KEY],
        F.when(pattern["redaction_flag"], ", redacted").otherwise(""),
    )
    return F.concat_ws(
        " ",
        F.format_string(
            "%s, on %d report(s): %s.",
            pattern["problem"],
            pattern["reports"],
            citations,
        ),
        F.when(pattern["quote"].isNotNull(), quote),
    )


def _format_summary() -> Column:
    counts_text = F.format_string(
        "%d segment(s) from %d report(s) (%s).", "segments", "reports", "event_mix"
    )
    redaction_text = F.format_string(
        f"%d segment(s) are redacted: {REDACTION_NOTE}.", "redacted"
    )
    findings = F.concat_ws(
        " ",
        counts_text,
        F.transform("patterns", _format_pattern),
        F.when(F.col("redacted") > 0, redaction_text).otherwise(
            "No segment is marked as redacted."
        ),
    )
    body = F.when(F.col("segments") > 0, findings).otherwise(
        "No narrative matches this request."
    )
    return F.concat_ws(" ", body, F.lit(DISCLAIMER))


def summarise_hits(
    hits: DataFrame, requests: DataFrame, documents: DataFrame, problems: DataFrame
) -> DataFrame:
    """Build one ``summary`` per request: event type counts, failure patterns, quotes, redactions.

    Each hit's pattern is inferred from its own text. Term-to-problem associations are learned
    from all documents and the problems coded on their reports.
    """
    queries = requests.select("request_id", "query_text")
    hits = materialize(hits)
    patterns = _group_hits_by_pattern(hits, documents, problems)
    totals = hits.groupBy("request_id").agg(
        F.count("*").alias("segments"),
        F.count_distinct(REPORT_KEY).alias("reports"),
        F.count_if("redaction_flag").alias("redacted"),
    )
    event_count_text = F.format_string("%s %d", "event_type", "n")
    event_mix = (
        hits.groupBy("request_id", fill_blank_label("event_type").alias("event_type"))
        .agg(F.count_distinct(REPORT_KEY).alias("n"))
        .groupBy("request_id")
        .agg(
            F.array_join(_collect_sorted(-F.col("n"), event_count_text), ", ").alias(
                "event_mix"
            )
        )
    )
    return with_disclaimer(
        queries.join(totals, "request_id", "left")
        .join(event_mix, "request_id", "left")
        .join(patterns, "request_id", "left")
        .fillna(0, ["segments", "reports", "redacted"])
        .withColumns(
            {
                "patterns": F.coalesce("patterns", F.array()),
                "summary": _format_summary(),
            }
        )
        .drop("event_mix")
    )


def supporting_reports(
    hits: DataFrame, documents: DataFrame, classifier: CueClassifier
) -> DataFrame:
    """List each request's reports by failure mode, quoting each report's top-ranked hit."""
    hit_documents = documents.join(
        materialize_for_join(hits.select("request_id", "hit_rank", TEXT_KEY)), TEXT_KEY
    )
    citation_cols = (
        TEXT_KEY,
        "report_number",
        "event_type",
        "citation_title",
        "source_url",
        "quote",
    )
    pattern_keys = "request_id", "failure_mode"
    reports = (
        classifier.with_quotes(hit_documents)
        .groupBy(*pattern_keys, REPORT_KEY)
        .agg(
            F.count("*").alias("segments"),
            F.bool_or("redaction_flag").alias("redacted"),
            F.min(F.struct(F.col("hit_rank").alias("best_rank"), *citation_cols)).alias(
                "best"
            ),
        )
    )
    pattern_report_count = (
        F.count("*").over(Window.partitionBy(*pattern_keys)).alias("pattern_reports")
    )
    result = reports.select(
        *pattern_keys,
        REPORT_KEY,
        pattern_report_count,
        "segments",
        "redacted",
        "best.*",
    )
    return with_disclaimer(
        result.withMetadata("redacted", {"comment": f"True if {REDACTION_NOTE}."})
    )
