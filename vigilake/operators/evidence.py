"""Queries that combine counts, coded outcomes and cited narratives.

Queries that quote narratives filter to a cohort of reports first, so only that cohort's text is
shuffled. Every result includes the disclaimer on the limitations of report counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import (
    first_per_key,
    skew_aware_join,
    nulls_last,
    materialize,
    union_by_name,
    top,
)
from vigilake.functions.text import has_value, is_description, contains_ignore_case
from vigilake.names import REPORT_KEY, TEXT_KEY
from vigilake.operators.classify import (
    TAXONOMIES,
    Classifier,
    CueClassifier,
    filter_keyed_descriptions,
)
from vigilake.operators.corpus import DEFAULT_BASE_URL, build_cohort_documents
from vigilake.operators.curate import explode_patient_codes
from vigilake.operators.metrics import (
    Filter,
    between,
    build_event_aggregates,
    dimension_filter,
    select_events,
)
from vigilake.operators.notice import with_disclaimer
from vigilake.operators.questions import get_lookback_start_date
from vigilake.operators.star import (
    Cohort,
    Star,
    select_primary_device,
    deduplicate_problems,
)

_CITATION_COLUMNS = (REPORT_KEY, "report_number", "citation_title", "source_url")
_QUOTATION_COLUMNS = (TEXT_KEY, *_CITATION_COLUMNS, "redaction_flag", "narrative_text")
_SUPPORTING_QUOTE_COLUMNS = (TEXT_KEY, *_CITATION_COLUMNS, "redaction_flag", "quote")


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("report_year"), F.asc(TEXT_KEY)]


def _codes(star: Star, kind: str) -> DataFrame:
    return explode_patient_codes(star.patients).where(F.col("code_kind") == kind)


def _get_distinct_outcomes(star: Star) -> DataFrame:
    return (
        _codes(star, "outcome")
        .select(REPORT_KEY, F.col("code").alias("outcome"))
        .distinct()
    )


def _count_reports_per_item(**sections: tuple[DataFrame, str]) -> DataFrame:
    """Count distinct reports per value of each section's column."""
    items = union_by_name(
        df.select(
            F.lit(section).alias("section"), F.col(column).alias("item"), REPORT_KEY
        )
        for section, (df, column) in sections.items()
    )
    return items.groupBy("section", "item").agg(
        F.count_distinct(REPORT_KEY).alias("reports")
    )


def _get_top_group_literals(groups: DataFrame, *order_by: Column) -> dict[str, Column]:
    """Return the top group's values as literal columns, or nulls if ``groups`` is empty."""
    top_row = groups.orderBy(*order_by).first()
    return {
        field.name: F.lit(top_row[field.name] if top_row else None).cast(field.dataType)
        for field in groups.schema
    }


def _get_most_frequent(
    df: DataFrame, column: str, count_alias: str = "n"
) -> dict[str, Column]:
    counts = (
        df.where(has_value(column)).groupBy(column).agg(F.count("*").alias(count_alias))
    )
    return _get_top_group_literals(counts, F.desc(count_alias), F.asc(column))


def device_profile(
    star: Star,
    device_filter: Filter,
    years: int,
    as_of: date,
    k: int = 10,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Count a device's recent event types, problems and outcomes, and cite ``k`` descriptions."""
    date_filter = between("date_received", get_lookback_start_date(years, as_of), as_of)
    events = materialize(
        select_events(star, [device_filter, date_filter]).select(
            REPORT_KEY, "event_type"
        )
    )
    cohort = star.of_reports(events)
    counts = _count_reports_per_item(
        event_type=(events, "event_type"),
        problem=(cohort.problems, "device_problem"),
        outcome=(_codes(cohort, "outcome"), "code"),
    )
    descriptions = top(
        build_cohort_documents(cohort, base_url).where(is_description()),
        _newest_first(),
        k,
    )
    citations = descriptions.select(
        F.lit("narrative").alias("section"),
        F.col(TEXT_KEY).alias("item"),
        *_CITATION_COLUMNS
    )
    return with_disclaimer(union_by_name([counts, citations]))


def device_failure_modes(
    star: Star, classifier: Classifier, device_filter: Filter, year: int
) -> DataFrame:
    """Count a device's malfunction reports in a year by the failure modes in their descriptions.

    Reports without a description are counted under a null failure mode.
    """
    filters = [
        device_filter,
        dimension_filter("event_type", "Malfunction"),
        dimension_filter("report_year", year),
    ]
    cohort = star.of_reports(select_events(star, filters))
    failure_modes = classifier(cohort.narratives.where(is_description())).select(
        REPORT_KEY, "failure_mode"
    )
    # The size of each collected set is bounded by the number of labels in the taxonomy.
    modes_per_report = (
        union_by_name([cohort.keys, failure_modes])
        .groupBy(REPORT_KEY)
        .agg(F.collect_set("failure_mode").alias("modes"))
    )
    rank_window = Window.orderBy(F.desc("reports"), F.asc_nulls_last("failure_mode"))
    return with_disclaimer(
        modes_per_report.select(F.explode_outer("modes").alias("failure_mode"))
        .groupBy("failure_mode")
        .agg(F.count("*").alias("reports"))
        .withColumn("malfunction_reports", cohort.keys.agg(F.count("*")).scalar())
        .withColumn("place", F.row_number().over(rank_window))
    )


def _get_top_death_code_descriptions(
    star: Star, base_url: str
) -> tuple[dict[str, Column], DataFrame]:
    """Return the product code with the most death reports, and those reports' descriptions."""
    deaths = select_events(
        star, [dimension_filter("event_type", "Death")], ["product_code"]
    )
    deaths = materialize(deaths.select(REPORT_KEY, "product_code"))
    top_code = _get_most_frequent(deaths, "product_code", "death_count")
    cohort = star.of_reports(
        deaths.where(F.col("product_code") == top_code["product_code"])
    )
    is_death_description = is_description() & (F.col("event_type") == "Death")
    return top_code, build_cohort_documents(cohort, base_url).where(
        is_death_description
    )


def _supporting_quote_struct() -> Column:
    """Build a citation struct that sorts documents with a quote first, so ``min`` prefers them."""
    return F.struct(F.isnull("quote").alias("lacks_quote"), *_SUPPORTING_QUOTE_COLUMNS)


def top_death_code_evidence(
    star: Star, k: int = 10, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Find the product code with the most death reports and quote their latest descriptions."""
    top_code, descriptions = _get_top_death_code_descriptions(star, base_url)
    quotes = top(descriptions, _newest_first(), k).withColumns(top_code)
    return with_disclaimer(quotes.select("place", *top_code, *_QUOTATION_COLUMNS))


def summarise_death_narratives(
    star: Star, classifier: CueClassifier, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Count death descriptions and quote one per failure mode for the code with the most deaths."""

    def count_reports_if(condition: Column) -> Column:
        return F.count_distinct(F.when(condition, F.col(REPORT_KEY)))

    top_code, descriptions = _get_top_death_code_descriptions(star, base_url)
    aggregates = {
        "segments": F.count("*"),
        "reports": F.count_distinct(REPORT_KEY),
        "death_described_reports": count_reports_if(
            F.col("severity_bucket") == "Death"
        ),
        "redacted_reports": count_reports_if(F.col("redaction_flag")),
    }
    mode_stats = (
        classifier.with_quotes(descriptions)
        .groupBy("failure_mode")
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.min(_supporting_quote_struct()).alias("cited")
        )
    )
    rank = (
        F.row_number()
        .over(Window.orderBy(F.desc("reports"), "failure_mode"))
        .alias("place")
    )
    summary = mode_stats.withColumns(top_code).select(
        rank, *top_code, "failure_mode", *aggregates, "cited.*"
    )
    return with_disclaimer(summary.drop("lacks_quote"))


def spike_year_evidence(
    star: Star, device_filter: Filter, k: int = 10, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Quote descriptions from the year a device's injury and malfunction reports rose the most."""
    events = select_events(
        star, [device_filter, dimension_filter("event_type", "Injury", "Malfunction")]
    )
    events = materialize(
        events.select(REPORT_KEY, "event_type", "report_year").dropna()
    )
    total = F.col("injury_count") + F.col("malfunction_count")
    prior_year_total = F.sum(total).over(
        Window.orderBy("report_year").rangeBetween(-1, -1)
    )
    yearly_counts = (
        events.groupBy("report_year")
        .agg(*build_event_aggregates(["injury_count", "malfunction_count"]))
        .withColumn("rise", total - F.coalesce(prior_year_total, F.lit(0)))
    )
    spike_year = _get_top_group_literals(
        yearly_counts, F.desc("rise"), F.desc("report_year")
    )
    cohort = star.of_reports(
        events.where(F.col("report_year") == spike_year["report_year"])
    )
    descriptions = build_cohort_documents(cohort, base_url).where(is_description())
    quotes = top(descriptions, [TEXT_KEY], k).withColumns(spike_year)
    return with_disclaimer(quotes.select("place", *spike_year, *_QUOTATION_COLUMNS))


def _get_top_manufacturer(star: Star, device_filter: Filter) -> tuple[Column, Cohort]:
    """Return a device's most-reported manufacturer and its cohort of reports for that device."""
    events = select_events(star, [device_filter], ["manufacturer_name"])
    events = materialize(events.select(REPORT_KEY, "manufacturer_name"))
    manufacturer = _get_most_frequent(events, "manufacturer_name")["manufacturer_name"]
    return manufacturer, star.of_reports(
        events.where(F.col("manufacturer_name") == manufacturer)
    )


def count_manufacturer_failure_outcomes(
    star: Star,
    classifier: CueClassifier,
    device_filter: Filter,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Count the top manufacturer's reports by failure mode and patient outcome.

    Each row cites one description. Reports without a description are counted under a null
    failure mode, and those without an outcome under a null outcome.
    """
    manufacturer, cohort = _get_top_manufacturer(star, device_filter)
    descriptions = classifier.with_quotes(
        build_cohort_documents(cohort, base_url).where(is_description())
    )
    citations = descriptions.groupBy(REPORT_KEY, "failure_mode").agg(
        F.min(_supporting_quote_struct()).alias("cited")
    )
    failure_modes = materialize(cohort.keys.join(citations, REPORT_KEY, "left"))
    mode_counts = failure_modes.groupBy(F.col("failure_mode").alias("mode")).count()
    return with_disclaimer(
        failure_modes.join(_get_distinct_outcomes(cohort), REPORT_KEY, "left")
        .groupBy("failure_mode", "outcome")
        .agg(F.count("*").alias("reports"), F.min("cited").alias("cited"))
        .join(mode_counts, F.col("failure_mode").eqNullSafe(F.col("mode")))
        .select(
            manufacturer.alias("manufacturer_name"),
            "failure_mode",
            "outcome",
            "reports",
            F.col("count").alias("mode_reports"),
            "cited.*",
        )
        .drop("lacks_quote")
    )


def top_manufacturer_outcomes(star: Star, device_filter: Filter) -> DataFrame:
    """Count reports by problem and patient outcome for a device's most-reported manufacturer."""
    manufacturer, cohort = _get_top_manufacturer(star, device_filter)
    counts = _count_reports_per_item(
        device_problem=(cohort.problems, "device_problem"),
        patient_problem=(_codes(cohort, "problem"), "code"),
        outcome=(_codes(cohort, "outcome"), "code"),
    )
    return with_disclaimer(
        counts.select(
            "section", "item", manufacturer.alias("manufacturer_name"), "reports"
        )
    )


def top_problem_outcomes(star: Star, device_filter: Filter, k: int = 10) -> DataFrame:
    """Count reports by patient outcome for each of a device's ``k`` most-reported problems.

    Reports without an outcome are counted under a null outcome.
    """
    cohort = star.of_reports(select_events(star, [device_filter]))
    problems = deduplicate_problems(cohort).where(has_value("device_problem"))
    counts = problems.groupBy("device_problem").agg(
        F.count("*").alias("problem_reports")
    )
    top_problems = top(counts, [F.desc("problem_reports"), "device_problem"], k)
    return with_disclaimer(
        problems.join(F.broadcast(top_problems), "device_problem")
        .join(_get_distinct_outcomes(cohort), REPORT_KEY, "left")
        .groupBy(*top_problems.columns, "outcome")
        .agg(F.count("*").alias("reports"))
    )


def mention_outcomes(star: Star, phrase: str) -> DataFrame:
    """Count all reports whose text mentions a phrase, by product code and patient outcome."""
    cohort = star.of_reports(
        star.narratives.where(contains_ignore_case("narrative_text", phrase))
    )
    devices = select_primary_device(cohort.devices).select(REPORT_KEY, "product_code")
    reports = cohort.keys.join(devices, REPORT_KEY, "left")
    outcome_counts = (
        reports.join(_get_distinct_outcomes(cohort), REPORT_KEY, "left")
        .groupBy("product_code", "outcome")
        .agg(F.count("*").alias("reports"))
    )
    code_counts = reports.groupBy(F.col("product_code").alias("code")).agg(
        F.count("*").alias("code_reports")
    )
    join_condition = F.col("product_code").eqNullSafe(F.col("code"))
    return with_disclaimer(
        outcome_counts.join(code_counts, join_condition).drop("code")
    )


def problem_harm_matrix(star: Star) -> DataFrame:
    """Count reports where a device problem and a patient problem co-occur, per product code.

    Both code lists are deduplicated per report before the join, so a report contributes at most
    once to each cell of the matrix, however many times it was ingested.
    """
    devices = select_primary_device(star.devices).where(has_value("product_code"))
    deaths = star.events.where(F.col("event_type") == "Death")
    patient_problems = _codes(star, "problem").select(
        REPORT_KEY, F.col("code").alias("patient_problem")
    )
    return with_disclaimer(
        devices.select(REPORT_KEY, "product_code")
        .join(
            deaths.groupBy(REPORT_KEY).agg(F.count("*").alias("deaths")),
            REPORT_KEY,
            "left",
        )
        .join(deduplicate_problems(star).where(has_value("device_problem")), REPORT_KEY)
        .join(patient_problems.distinct(), REPORT_KEY)
        .groupBy("product_code", "device_problem", "patient_problem")
        .agg(F.count("*").alias("reports"), F.count("deaths").alias("death_reports"))
    )


def labelled_failures(star: Star, enrichment: DataFrame) -> DataFrame:
    """Count labelled segments and their reports by product code, failure mode and severity.

    Each segment is counted once with its latest labels; deleted segments are excluded. The report
    key comes from the segment rather than the label, using the minimum key if there are several.
    """
    newest_first = [F.desc("enriched_at"), *nulls_last(*TAXONOMIES)]
    latest_labels = first_per_key(enrichment, [TEXT_KEY], newest_first)
    # Deduplicate both sides before the join so that a hot key cannot fan out.
    report_keys = star.segments.groupBy(TEXT_KEY).agg(
        F.min(REPORT_KEY).alias(REPORT_KEY)
    )
    devices = select_primary_device(star.devices).select(REPORT_KEY, "product_code")
    return with_disclaimer(
        skew_aware_join(
            latest_labels.drop(REPORT_KEY).join(report_keys, TEXT_KEY),
            devices,
            REPORT_KEY,
            "left",
        )
        .groupBy("product_code", *TAXONOMIES)
        .agg(
            F.count("*").alias("segments"),
            F.count_distinct(REPORT_KEY).alias("reports"),
        )
    )


def severity_triage(star: Star, classifier: Classifier) -> DataFrame:
    """Return reports whose description is classified as more severe than their coded event type."""

    def severity_level(column: str, injury_label: str) -> Column:
        """Return 2 for a death, 1 for an injury and 0 otherwise."""
        return F.coalesce(
            F.array_position(F.lit([injury_label, "Death"]), F.col(column)), F.lit(0)
        )

    text_severity = classifier(filter_keyed_descriptions(star.narratives)).select(
        REPORT_KEY,
        TEXT_KEY,
        severity_level("severity_bucket", "Serious Injury").alias("text_level"),
    )
    max_text_severity = first_per_key(
        text_severity, [REPORT_KEY], [F.desc("text_level"), TEXT_KEY]
    )
    max_coded_severity = star.events.groupBy(REPORT_KEY).agg(
        F.max(severity_level("event_type", "Injury")).alias("coded_level")
    )
    text_level = F.col("text_level")
    coded_level = F.col("coded_level")
    return with_disclaimer(
        max_text_severity.join(max_coded_severity, REPORT_KEY)
        .where(text_level > coded_level)
        .join(select_primary_device(star.devices), REPORT_KEY, "left")
        .select(
            REPORT_KEY,
            F.when(text_level == 2, "Death")
            .otherwise("Serious Injury")
            .alias("text_severity"),
            F.when(coded_level == 1, "Injury").otherwise("Other").alias("coded_as"),
            TEXT_KEY,
            "product_code",
        )
    )
