"""End-to-end CLI tests against a deployed store."""

import shlex

import pytest

from tests.support import row_counter
from vigilake.cli import COMMANDS, main
from vigilake.operators.notice import DISCLAIMER, get_disclaimer


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    path_options = {
        "store": f"--store {tmp_path_factory.mktemp('cli')}/store",
        "manifest": f"--manifest {sample_dir}/manifest_pages.parquet",
        "archives": f"--archives {sample_dir}/report_archives.parquet",
        "cues": f"--cues {sample_dir}/label_cues.parquet",
        "data": f"--data {sample_dir}",
    }

    def run_command(command: str):
        output = tmp_path_factory.mktemp("result") / "rows"
        assert (
            main(
                [*shlex.split(command.format(**path_options)), "--output", str(output)]
            )
            == 0
        )
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


DEPLOY_COMMAND = "deploy {store} {manifest} {archives} {cues} --min-corpus-rows 100 --scope last_5_years"


@pytest.fixture(scope="module")
def installed(run):
    return run(DEPLOY_COMMAND).first()


def test_deploy_is_idempotent(run, installed):
    assert installed.ledger_rows == installed.fact_rows > 0
    assert run(DEPLOY_COMMAND).first() == installed


def test_metrics_match_equivalent_sql(run, installed):
    where = (
        "--where event_type=Death --where event_type=Injury --where report_year=2024"
    )
    metrics_df = run(f"metrics report_count {{store}} --by device_class {where}")
    sql_df = run(
        'sql {store} "SELECT device_class, count(mdr_report_key) AS n FROM event_star '
        "WHERE event_type IN ('Death', 'Injury') AND report_year = 2024 GROUP BY ALL\""
    )
    assert row_counter(metrics_df) == row_counter(sql_df) != {}
    assert get_disclaimer(metrics_df) == DISCLAIMER


def test_search_applies_filters(run, installed):
    hits_df = run("search leaking {store} --where event_type=Malfunction --hits 100")
    expected_df = run(
        'sql {store} "SELECT DISTINCT mdr_text_key FROM narrative_enriched '
        "WHERE event_type = 'Malfunction' "
        "AND narrative_text RLIKE '(?i)(?<![a-z])leaking(?![a-z])'\""
    )
    assert (
        row_counter(hits_df, "mdr_text_key")
        == row_counter(expected_df.dropna(), "mdr_text_key")
        != {}
    )


def test_update_without_new_data_only_backfills_labels(run, installed):
    assert run("enrich batch {store} {cues} --batch-size 5").count() == 5
    stats = run(
        "update {store} {manifest} {archives} {cues} --scope last_5_years"
    ).first()
    assert (
        stats.partitions_loaded,
        stats.partitions_curated,
        stats.partitions_indexed,
    ) == (0, 0, 0)
    assert stats.segments_enriched > 0
    assert run("enrich all {store} {cues}").isEmpty()
    labelled_count = sum(row_counter(run("labels {store}"), "segments").elements())
    assert labelled_count == installed.enriched_rows + 5 + stats.segments_enriched
    metric = run("monitor {store}").where("metric_name = 'row_count'").first()
    assert metric.metric_value == metric.previous_value == installed.fact_rows


def test_integrity_checks_pass_after_deploy(run, installed):
    load_status = run("status {store}").where("status = 'LOADED'").first()
    assert load_status.rows_loaded == installed.raw_rows
    assert run("reconcile {store} {manifest}").where("ledger_mismatch").isEmpty()
    assert run("repair {store} {manifest} {archives}").isEmpty()
    profile_df = run("profile {store}").where(
        "measure IN ('raw_rows', 'fact_rows', 'control_loaded')"
    )
    assert row_counter(profile_df, "amount") == {installed.raw_rows: 3}


@pytest.fixture(scope="module")
def adopted(run, tmp_path_factory) -> str:
    """Publish a store containing exactly the sample's raw rows and return its --store option."""
    store_option = f"--store {tmp_path_factory.mktemp('adopted')}/store"
    for job in ("adopt raw_device_event {data}", "curate", "publish"):
        run(f"{job} {store_option}")
    return store_option


def test_problem_estimates_approximate_exact_metric(run, adopted):
    estimate = run(f"estimate-problems {adopted}").where("level = 'all'").first()
    exact_count = run(f"metrics affected_report_count {adopted}").first()[0]
    assert estimate.affected_reports == pytest.approx(exact_count, rel=0.05)


def test_themes_clusters_stored_embeddings(run, adopted):
    run(f"index {adopted}")
    run(f"embed {adopted}")
    assert set(row_counter(run(f"themes {adopted} --themes 3"), "theme")) == {0, 1, 2}


def test_search_summarises_hits(run, installed):
    (summary,) = run("search leaking {store} --hits 3 --summary").collect()
    assert summary.segments == 3 and summary.summary.endswith(DISCLAIMER)


def test_device_query_requires_device_or_code(spark, tmp_path, capsys):
    assert main(["top-problems", "--store", str(tmp_path)]) == 1
    assert "--device or --code" in capsys.readouterr().err


def test_catalog_query_prints_result(spark, sample_dir, capsys):
    assert main(["query", "load_status", "--data", sample_dir]) == 0
    assert "LOADED" in capsys.readouterr().out


def test_invalid_settings_fail_without_creating_store(spark, tmp_path, capsys):
    assert (
        main(["deploy", "--store", str(tmp_path / "store"), "--sample-size", "0"]) == 1
    )
    assert "sample_size" in capsys.readouterr().err
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
