"""Tests for device co-reporting graphs with long chains, cycles and skewed reports."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, row_counter, collect_dicts, run_statement
from vigilake.frames import create_local_df
from vigilake.operators import co_reporting
from vigilake.operators.components import connected_components
from vigilake.queries.catalog import QUERIES


def test_connected_components_handles_long_chains_and_cycles(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(400)]
    rng.shuffle(nodes)
    components = [nodes[:250], sorted(nodes[250:380]), nodes[380:398], nodes[398:]]
    edges = [pair for component in components for pair in pairwise(component)]
    edges += [(nodes[380], nodes[397]), (nodes[399], nodes[398]), ("alone", "alone")]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a string, b string"
    )
    expected = {
        (node, min(component)): 1 for component in components for node in component
    }
    assert row_counter(connected_components(edges_df)) == expected


@pytest.mark.parametrize("name", ["co_reported_manufacturers", "device_systems"])
def test_salting_reports_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(co_reporting, "NAMES_PER_LANE", 2)
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, awkward_dir)),
        run_statement(name, awkward_dir),
    )


def test_large_report_avoids_pairwise_expansion(spark):
    devices_df = spark.range(100_000).select(
        F.lit("huge").alias("mdr_report_key"),
        F.col("id").cast("string").alias("brand_name"),
    )
    systems_df = co_reporting.device_systems(devices_df).drop("brand_name")
    assert row_counter(systems_df.groupBy(*systems_df.columns).count()) == {
        ("0", 100_000, 99_999, 100_000): 1
    }


def test_large_reports_with_same_brands_avoid_pairwise_expansion(spark):
    brand_col = F.col("id").cast("string").alias("brand_name")
    large_df = spark.range(100_000).select(
        F.explode(F.lit(["a", "b"])).alias("mdr_report_key"), brand_col
    )
    small_df = spark.range(99_999, 100_001).select(F.lit("c"), brand_col)
    degree_counts_df = (
        co_reporting.device_systems(large_df.union(small_df))
        .groupBy("linked_brands")
        .count()
    )
    assert dict(degree_counts_df.collect()) == {99_999: 99_999, 100_000: 1, 1: 1}
