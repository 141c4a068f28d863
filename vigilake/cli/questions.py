"""Read-only subcommands: metrics, search, SQL and predefined analytical queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from vigilake.cli.options import Arguments, CommandRegistry
from vigilake.frames import create_local_df
from vigilake.operators import evidence, metrics, questions, sketches, trends
from vigilake.operators.classify import CueClassifier
from vigilake.operators.corpus import ATTRIBUTES
from vigilake.operators.notice import with_disclaimer
from vigilake.operators.star import Star
from vigilake.operators.summaries import summarise_hits, supporting_reports
from vigilake.plans import deployment, vectors
from vigilake.plans.publishing import serving_star
from vigilake.plans.training import choose_classifier
from vigilake.queries.catalog import QUERIES
from vigilake.sources import schemas
from vigilake.sources.store import Store

QUERY_COMMANDS = CommandRegistry()
DEVICE_OPTIONS = ("--store", "--device", "--code")


def _load_star_schema(spark: SparkSession, args: Arguments) -> Star:
    return serving_star(Store(spark, args.store))


def _build_device_filter(args: Arguments) -> metrics.Filter | None:
    if args.device and args.code:
        raise ValueError("give --device or --code, not both")
    if args.code:
        return metrics.product_code_filter(args.code)
    return metrics.device_name_filter(args.device) if args.device else None


def _load_star_and_device_filter(
    spark: SparkSession, args: Arguments
) -> tuple[Star, metrics.Filter]:
    """Return the star schema and the device filter, requiring --device or --code."""
    if (device_filter := _build_device_filter(args)) is None:
        raise ValueError("this question needs --device or --code")
    return _load_star_schema(spark, args), device_filter


def _load_cue_classifier(spark: SparkSession, args: Arguments) -> CueClassifier:
    if not args.cues:
        raise ValueError(
            "this question needs --cues, to find the passages that it quotes"
        )
    return CueClassifier(spark.read.schema(schemas.LABEL_CUES).parquet(args.cues))


def _resolve_period(args: Arguments) -> tuple[int, date]:
    return args.years, args.as_of or datetime.now(UTC).date()


@QUERY_COMMANDS.add("query", "name", "--data")
def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return QUERIES[args.name](spark, args.data)


@QUERY_COMMANDS.add(
    "metrics", "metrics", *DEVICE_OPTIONS, "--by", "--where", "--order", "--limit"
)
def run_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate metrics by dimension. Filters on the same dimension are combined with OR."""
    filters = [
        metrics.dimension_filter(
            dimension, *[value for key, value in args.where if key == dimension]
        )
        for dimension in dict(args.where)
    ]
    if device_filter := _build_device_filter(args):
        filters.append(device_filter)
    star = _load_star_schema(spark, args)
    result_df = metrics.query_metrics(
        star, args.metrics, args.by, filters, args.order, args.limit
    )
    return with_disclaimer(result_df)


@QUERY_COMMANDS.add("estimate-problems", "--store")
def run_estimate_problems(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate report counts per problem from the sketches maintained by the curate job."""
    summaries = Store(spark, args.store).problem_summaries
    if not summaries.exists():
        raise ValueError("the store has no problem sketches; run curate first")
    return with_disclaimer(sketches.approximate_affected_reports(summaries.read()))


@QUERY_COMMANDS.add(
    "search", "texts", "--store", "--where", "--hits", "--summary", "--cues"
)
def run_search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find narrative segments with citations; --cues lists their reports by failure mode instead."""
    if unknown := set(dict(args.where)) - set(ATTRIBUTES):
        raise ValueError(
            f"unknown attribute {min(unknown)!r}; choose from {', '.join(ATTRIBUTES)}"
        )
    filters = [{"attribute_name": name, "wanted": value} for name, value in args.where]
    request_rows = [
        {"request_id": request_id, "query_text": text, "filters": filters}
        for request_id, text in enumerate(args.texts, start=1)
    ]
    requests_df = create_local_df(spark, request_rows, schemas.SEARCH_REQUESTS)
    store = Store(spark, args.store)
    hits_df = vectors.search_store(store, requests_df, args.hits)
    documents_df = store.documents.read()
    if args.summary:
        problems_df = Star.stored(store).problems
        return summarise_hits(hits_df, requests_df, documents_df, problems_df).orderBy(
            "request_id"
        )
    if args.cues:
        reports_df = supporting_reports(
            hits_df, documents_df, _load_cue_classifier(spark, args)
        )
        return reports_df.orderBy("request_id", "failure_mode", "best_rank")
    return hits_df.orderBy("request_id", "hit_rank")


@QUERY_COMMANDS.add("sql", "statement", "--store")
def run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the curated tables and the report-level views."""
    deployment.register_views(_load_star_schema(spark, args))
    return spark.sql(args.statement)


@QUERY_COMMANDS.add(
    "recent-count", *DEVICE_OPTIONS, "--event-type", "--years", "--as-of"
)
def run_recent_count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count a device's reports of one event type within the lookback window."""
    query_args = (
        *_load_star_and_device_filter(spark, args),
        args.event_type,
        *_resolve_period(args),
    )
    return with_disclaimer(questions.count_recent_events(*query_args))


@QUERY_COMMANDS.add("top-manufacturers", *DEVICE_OPTIONS, "--top")
def run_top_manufacturers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank a device's manufacturers by report count."""
    return with_disclaimer(
        questions.rank_manufacturers(
            *_load_star_and_device_filter(spark, args), args.top
        )
    )


@QUERY_COMMANDS.add("top-problems", *DEVICE_OPTIONS, "--top")
def run_top_problems(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank a device's coded problems, with the patient outcomes reported for each."""
    outcomes_df = evidence.top_problem_outcomes(
        *_load_star_and_device_filter(spark, args), args.top
    )
    return outcomes_df.orderBy("place", "outcome")


@QUERY_COMMANDS.add("top-maker-outcomes", *DEVICE_OPTIONS)
def run_top_maker_outcomes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the problems and outcomes for a device's most-reported manufacturer."""
    return evidence.top_manufacturer_outcomes(
        *_load_star_and_device_filter(spark, args)
    )


@QUERY_COMMANDS.add("compare", *DEVICE_OPTIONS)
def run_compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare the brands that share a product code."""
    brands_df = questions.compare_devices(
        _load_star_schema(spark, args), _build_device_filter(args)
    )
    return with_disclaimer(brands_df.orderBy("product_code", "brand_rank"))


@QUERY_COMMANDS.add("trend", *DEVICE_OPTIONS, "--period")
def run_trend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count reports per product code and period (quarterly by default)."""
    period = args.period or "quarter"
    counts_df = trends.compute_product_code_trend(
        _load_star_schema(spark, args), period, _build_device_filter(args)
    )
    return with_disclaimer(
        counts_df.orderBy("product_code", f"{period}_start", "breakdown", "category")
    )


@QUERY_COMMANDS.add("spikes", "--store", "--period", "--baseline", "--threshold")
def run_spikes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Detect spikes in report counts per product code or problem (monthly by default)."""
    settings = args.period or "month", args.baseline, args.threshold
    spikes_df = trends.detect_spikes(_load_star_schema(spark, args), *settings)
    return with_disclaimer(spikes_df.orderBy("z_score", ascending=False))


@QUERY_COMMANDS.add("spike-drivers", "--store", "--period", "--baseline", "--threshold")
def run_spike_drivers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the brands, lots and problems that drive each product code spike."""
    settings = args.period or "month", args.baseline, args.threshold
    return trends.rank_spike_drivers(_load_star_schema(spark, args), *settings)


@QUERY_COMMANDS.add(
    "device-profile", *DEVICE_OPTIONS, "--years", "--as-of", "--top", "--base-url"
)
def run_device_profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile a device's recent reports: event types, problems, outcomes and cited narratives."""
    return evidence.device_profile(
        *_load_star_and_device_filter(spark, args),
        *_resolve_period(args),
        args.top,
        args.base_url,
    )


@QUERY_COMMANDS.add("failure-modes", *DEVICE_OPTIONS, "--year", "--cues")
def run_failure_modes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count a device's malfunction reports for one year by failure mode."""
    star, device_filter = _load_star_and_device_filter(spark, args)
    classifier = choose_classifier(Store(spark, args.store), args.cues)
    return evidence.device_failure_modes(star, classifier, device_filter, args.year)


@QUERY_COMMANDS.add("spike-year", *DEVICE_OPTIONS, "--top", "--base-url")
def run_spike_year(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quote narratives from the year in which a device's injuries and malfunctions rose most."""
    return evidence.spike_year_evidence(
        *_load_star_and_device_filter(spark, args), args.top, args.base_url
    )


@QUERY_COMMANDS.add("most-deaths", "--store", "--top", "--base-url")
def run_most_deaths(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quote the latest narratives for the product code with the most death reports."""
    return evidence.top_death_code_evidence(
        _load_star_schema(spark, args), args.top, args.base_url
    )


@QUERY_COMMANDS.add("death-accounts", "--store", "--cues", "--base-url")
def run_death_accounts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise all death narratives by failure mode for the product code with the most deaths."""
    return evidence.summarise_death_narratives(
        _load_star_schema(spark, args), _load_cue_classifier(spark, args), args.base_url
    )


@QUERY_COMMANDS.add("top-maker-accounts", *DEVICE_OPTIONS, "--cues", "--base-url")
def run_top_maker_accounts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count narrative failure modes and outcomes for a device's most-reported manufacturer."""
    star, device_filter = _load_star_and_device_filter(spark, args)
    return evidence.count_manufacturer_failure_outcomes(
        star, _load_cue_classifier(spark, args), device_filter, args.base_url
    )


@QUERY_COMMANDS.add("mentions", "phrase", "--store")
def run_mentions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count all reports that mention a phrase, by product code and patient outcome."""
    return evidence.mention_outcomes(_load_star_schema(spark, args), args.phrase)


@QUERY_COMMANDS.add("harms", "--store")
def run_harms(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count co-occurrences of patient harms and product problems."""
    return evidence.problem_harm_matrix(_load_star_schema(spark, args))


@QUERY_COMMANDS.add("labels", "--store")
def run_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the stored labels by product code, failure mode and severity."""
    return evidence.labelled_failures(
        _load_star_schema(spark, args), Store(spark, args.store).all_enrichment()
    )


@QUERY_COMMANDS.add("triage", "--store", "--cues")
def run_triage(spark: SparkSession, args: Arguments) -> DataFrame:
    """List reports whose description is classified as more severe than their coded event type."""
    classifier = choose_classifier(Store(spark, args.store), args.cues)
    return evidence.severity_triage(_load_star_schema(spark, args), classifier)
