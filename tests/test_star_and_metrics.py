"""Tests for the star schema and metric model, with hand-checked values for five synthetic reports."""

from datetime import date

import pytest

from tests.support import (
    row_counter,
    device,
    get_executed_plan,
    make_raw_df,
    make_report,
)
from vigilake.names import STAR_TABLES
from vigilake.operators import corpus, profiling, questions, trends
from vigilake.operators.metrics import (
    METRICS,
    product_code_filter,
    device_name_filter,
    dimension_filter,
    query_metrics,
)
from vigilake.operators.notice import DISCLAIMER, get_disclaimer
from vigilake.operators.star import Star, select_primary_device, event_star
from vigilake.queries.catalog import QUERIES

REPORTS = [
    make_report(
        "1",
        ("9", "THE TROCAR SEAL WAS LEAKING DURING SURGERY ON (B)(6)."),
        ("11", "(b)(4)"),
        event_type="Malfunction",
        date_received="20230131",
        date_of_event="20230101",
        product_problems=["Leak", "Leak", "Crack"],
        device=[
            device("ALPHA", "2"),
            device("BETA", "10", device_report_product_code="BBB"),
        ],
        patient=[{"patient_sex": "Male"}, {"patient_sex": "Female"}],
    ),
    make_report(
        "2",
        ("10", "THE PATIENT DIED ON (B) (6) AFTER A SOFTWARE ERROR."),
        event_type="Death",
        date_received="20230301",
        date_of_event="20230306",
        product_problems=["Leak", None],
        patient=[{"patient_sex": ""}],
    ),
    make_report(
        "3",
        ("12", None),
        ("14", ""),
        event_type="Injury",
        date_received="20240101",
        date_of_event="20100101",
        device=[device("AARDVARK", None), device("GAMMA"), device("DELTA")],
    ),
    make_report("4", event_type="", date_received="20230230", patient=[{}]),
    make_report("5", ("15", "EXACTLY TWENTY CHARS")),
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return Star.snapshot(make_raw_df(spark, REPORTS), *STAR_TABLES)


def test_each_table_has_expected_grain(star):
    assert [star.table(name).count() for name in STAR_TABLES] == [5, 5, 5, 4, 4]
    assert row_counter(star.events, "reporting_lag_days") == {
        30: 1,
        -5: 1,
        5113: 1,
        None: 2,
    }


def test_sequence_numbers_sort_as_text_with_nulls_last(star):
    primary_df = select_primary_device(star.devices).select(
        "mdr_report_key", "brand_name"
    )
    assert dict(primary_df.collect()) == {"1": "BETA", "3": "DELTA"}


def test_patient_sex_is_null_for_reports_without_patients(star):
    sex_by_report = dict(
        event_star(star).select("mdr_report_key", "patient_sex").collect()
    )
    assert sex_by_report == {
        "1": "Female",
        "2": "Unknown",
        "3": None,
        "4": "Unknown",
        "5": None,
    }


def test_citation_titles_use_placeholders_for_missing_values(star):
    assert set(row_counter(corpus.search_documents(star), "citation_title")) == {
        "BETA - Malfunction, 2023",
        "(unknown device) - Death, 2023",
        "(unknown device) - ?, ?",
    }


def test_profile_includes_long_lags_excluded_from_metric(star):
    assert tuple(query_metrics(star, METRICS).first()) == (5, 1, 1, 1, 30.0, 2)
    lag_stats = tuple(profiling.profile_reporting_lag(star.events).first())
    assert lag_stats == (date(2023, 1, 31), date(2024, 1, 1), 2572, 2571.5)


def test_year_range_excludes_undated_reports(star):
    assert dict(
        profiling.count_reports_by_year(star.events, (1995, 2023)).collect()
    ) == {2023: 2}


def test_problem_metrics_count_each_report_once(star):
    by_problem_df = query_metrics(star, ["affected_report_count"], ["device_problem"])
    assert dict(by_problem_df.collect()) == {"Leak": 2, "Crack": 1}
    filters = [dimension_filter("device_problem", "Leak", "Crack")]
    assert tuple(query_metrics(star, METRICS, where=filters).first()) == (
        2,
        1,
        0,
        1,
        30.0,
        2,
    )


def test_order_and_limit_break_ties_by_dimensions(star):
    options = {"order_by": ["-report_count"], "limit": 2}
    result_df = query_metrics(star, ["report_count"], ["patient_sex"], **options)
    assert [tuple(row) for row in result_df.collect()] == [("Unknown", 2), (None, 2)]


@pytest.mark.parametrize(
    "asked",
    [
        {"metrics": []},
        {"metrics": ["rate"]},
        {"metrics": ["report_count"], "dimensions": ["colour"]},
        {"metrics": ["report_count"], "dimensions": ["device_problem"]},
        {"metrics": ["report_count"], "order_by": ["death_count"]},
        {"metrics": ["report_count"], "limit": -1},
    ],
)
def test_rejects_invalid_metric_requests(star, asked):
    with pytest.raises(ValueError):
        query_metrics(star, **asked)


def test_device_filters_match_primary_device_by_name_or_code(star):
    for device_filter in (device_name_filter("bet"), product_code_filter("BBB")):
        assert row_counter(questions.count_events_by_year(star, device_filter)) == {
            (2023, 1, 0, 0, 1): 1
        }
    assert questions.count_events_by_year(star, device_name_filter("alpha")).isEmpty()


def test_lookback_start_date_handles_leap_days():
    assert questions.get_lookback_start_date(1, date(2024, 2, 29)) == date(2023, 3, 1)
    assert questions.get_lookback_start_date(3, date(2026, 6, 30)) == date(2023, 7, 1)


def test_supports_yearly_trends_and_quarterly_spikes(spark):
    days = ["20230105"] * 2 + ["20231105"] * 9
    devices = [device("PUMP", device_report_product_code="AAA")]
    reports = [
        make_report(str(n), date_received=day, device=devices)
        for n, day in enumerate(days)
    ]
    star = Star.over_raw(make_raw_df(spark, reports))
    yearly_df = trends.compute_product_code_trend(
        star, "year", product_code_filter("AAA")
    )
    assert row_counter(yearly_df, "year_start", "distinct_reports") == {
        (date(2023, 1, 1), 11): 2
    }
    spikes_df = trends.detect_spikes(star, "quarter", baseline=4)
    assert row_counter(spikes_df) == {
        ("product_code", "AAA", date(2023, 10, 1), 9, 0.5, 1.0, 8.5): 1
    }


def test_filter_does_not_reparse_payload(spark, sample_dir):
    plan = get_executed_plan(
        QUERIES["dim_device"](spark, sample_dir).where("brand_name > 'A'")
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "device_profile",
        "device_failure_modes",
        "top_death_code_evidence",
        "spike_year_evidence",
        "top_manufacturer_outcomes",
        "top_problem_outcomes",
        "mention_outcomes",
        "problem_harm_matrix",
        "severity_triage",
        "labelled_failures",
        "narrative_search",
        "filtered_search",
    ],
)
def test_evidence_queries_include_disclaimer(spark, empty_dir, name):
    assert get_disclaimer(QUERIES[name](spark, empty_dir)) == DISCLAIMER
