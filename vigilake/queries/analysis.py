"""Queries on the metric model: dimensional breakdowns, trends and common analyst questions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vigilake.names import DEVICES, EVENTS, NARRATIVES, PATIENTS, PROBLEMS, STAR_TABLES
from vigilake.operators import evidence, metrics, questions, trends
from vigilake.operators.metrics import (
    EVENT_METRICS,
    PROBLEM_METRIC,
    device_name_filter,
    dimension_filter,
    query_metrics,
)
from vigilake.operators.star import Star
from vigilake.queries.common import load_cue_classifier, open_parsed_star, raw_rows

# End date of the reporting periods used by the predefined queries.
AS_OF = date(2026, 6, 30)


def metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class 3 device event metrics by product code, manufacturer, year and patient sex.

    This is an example request; use ``metrics.query_metrics`` for other combinations.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS)
    dimensions = ["product_code", "manufacturer_name", "report_year", "patient_sex"]
    return query_metrics(
        star, list(EVENT_METRICS), dimensions, [dimension_filter("device_class", "3")]
    )


def metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event metrics overall and by each supported dimension.

    Every dimension sums to the total, so this also serves as a quick check for join fan-out.
    """
    return metrics.compute_metrics_by_dimension(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS)
    )


def metrics_by_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports by problem, event type and year.

    A report counts under each of its problems, so the counts are not additive across problems.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, PROBLEMS)
    return query_metrics(
        star, [PROBLEM_METRIC], ["device_problem", "event_type", "report_year"]
    )


def metrics_problem_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event metrics by specialty for reports that list a leak or a crack.

    A report that lists both is counted once.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    problem_filter = dimension_filter("device_problem", "Leak", "Crack")
    return query_metrics(
        star, list(EVENT_METRICS), ["medical_specialty"], [problem_filter]
    )


def metrics_mixed_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-grain and problem-grain metrics together, by product code and year.

    ``affected_report_count`` is the number of distinct reports that have any coded problem.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    metric_names = ["report_count", "death_count", "avg_reporting_lag", PROBLEM_METRIC]
    return query_metrics(star, metric_names, ["product_code", "report_year"])


def recent_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infusion pump malfunction reports from the last three years.

    Returns both the row count and the distinct report count to expose duplicate loads.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    device_filter = device_name_filter("infusion pump")
    return questions.count_recent_events(
        star, device_filter, "Malfunction", years=3, as_of=AS_OF
    )


def event_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare death, injury and malfunction reports for coronary stents by year.

    Only a report's primary device decides whether it is about a stent. Undated reports form a row
    of their own.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    return questions.count_events_by_year(star, device_name_filter("coronary stent"))


def top_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten surgical stapler manufacturers by report count.

    Names are not normalised, so one manufacturer can appear under several spellings.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    return questions.rank_manufacturers(star, device_name_filter("surgical stapler"))


def top_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten problems most often reported for insulin pumps.

    A problem is counted once per report, even if the report lists it several times.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    return questions.rank_problems(star, device_name_filter("insulin pump"))


def product_code_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarterly reports per product code: overall, by event type and by problem.

    ``breakdown`` identifies the series. Quarters without reports are omitted.
    """
    return trends.compute_product_code_trend(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    )


def compare_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the brands within each product code by event type distribution and top problem.

    Intended to help choose between similar devices. Report volume grows with sales, so the counts
    are not a safety ranking.
    """
    return questions.compare_devices(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    )


def spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a product code or problem spikes above its trailing-year baseline.

    A flag is a prompt for manual review. Returns one row per series and month with a z-score of at
    least 3.
    """
    return trends.detect_spikes(
        open_parsed_star(spark, data_dir, EVENTS, DEVICES, PROBLEMS)
    )


def spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the brands, lots and problems that drive each product code spike.

    Within each driver type, the value with the largest increase over its own trailing year ranks
    first.
    """
    raw_df = raw_rows(spark, data_dir)
    return trends.rank_spike_drivers(
        Star.snapshot(raw_df, EVENTS, DEVICES, PROBLEMS, details=True)
    )


def device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile three years of infusion pump reports: event types, problems, outcomes and citations.

    Returns a single summary table in which ``section`` identifies each part of the profile.
    """
    star = open_parsed_star(spark, data_dir, *STAR_TABLES)
    return evidence.device_profile(
        star, device_name_filter("infusion pump"), years=3, as_of=AS_OF
    )


def device_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last year's insulin pump malfunction reports by failure mode.

    A report counts under each mode assigned to its descriptions, or under null if it has none.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES)
    classifier = load_cue_classifier(spark, data_dir)
    device_filter = device_name_filter("insulin pump")
    return evidence.device_failure_modes(
        star, classifier, device_filter, year=AS_OF.year - 1
    )


def top_death_code_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest narratives for the product code with the most death reports.

    Each of the ten rows contains one cited description and the count for the product code.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES)
    return evidence.top_death_code_evidence(star)


def death_narrative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all death narratives by failure mode for the product code with the most deaths.

    Each failure mode includes its counts and one cited quote that supports the label.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES)
    return evidence.summarise_death_narratives(
        star, load_cue_classifier(spark, data_dir)
    )


def spike_year_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote from the year in which coronary stent injuries and malfunctions rose most.

    The counts say when something changed; the ten cited descriptions help to see what.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES)
    return evidence.spike_year_evidence(star, device_name_filter("coronary stent"))


def top_manufacturer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count problems and outcomes for the most-reported surgical stapler manufacturer.

    Returns one row per coded problem or outcome, with its distinct report count.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS, PROBLEMS)
    return evidence.top_manufacturer_outcomes(
        star, device_name_filter("surgical stapler")
    )


def manufacturer_narrative_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count narrative failure modes and outcomes for the top surgical stapler manufacturer.

    Complements ``top_manufacturer_outcomes``, which covers only the problems that were coded.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, NARRATIVES, PATIENTS)
    classifier = load_cue_classifier(spark, data_dir)
    device_filter = device_name_filter("surgical stapler")
    return evidence.count_manufacturer_failure_outcomes(star, classifier, device_filter)


def top_problem_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patient outcomes reported with each of the top ten insulin pump problems."""
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS, PROBLEMS)
    return evidence.top_problem_outcomes(star, device_name_filter("insulin pump"))


def mention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reports that mention device migration, by product code and outcome.

    Unlike a search, this finds every mention, so its counts are complete.
    """
    star = open_parsed_star(spark, data_dir, DEVICES, PATIENTS)
    return evidence.mention_outcomes(star, "device migration")


def problem_harm_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of patient harms and product problems per product code.

    The matrix is an input to risk management files. Co-occurrence does not imply causation.
    """
    star = open_parsed_star(spark, data_dir, EVENTS, DEVICES, PATIENTS, PROBLEMS)
    return evidence.problem_harm_matrix(star)
