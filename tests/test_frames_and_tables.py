"""Tests for the shared DataFrame helpers and stored table types."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward import PARTITIONS
from tests.support import (
    row_counter,
    list_data_files,
    get_executed_plan,
    overwrite_raw_partitions,
    make_report,
)
from vigilake import frames
from vigilake.session import get_shared_folder, shuffle_partitions_at_most
from vigilake.sources import tables

NO_BROADCAST_CONF = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_global_row_number_spans_range_partitions(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = frames.with_global_row_number(
        spark.range(1000).repartition(5), [F.desc("id")], "place"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {value: 1000 - value for value in range(1000)}


def test_row_number_per_key_spans_range_partitions(spark, sql_settings):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 800, "hot").otherwise("cold")
    )
    numbered_df = frames.with_row_number_per_key(df, "key", ["id"], "place", "size")
    expected = [(n, n + 1, 800) if n < 800 else (n, n - 799, 100) for n in range(900)]
    assert (
        sorted(row_counter(numbered_df, "id", "place", "size").elements()) == expected
    )


@pytest.mark.parametrize("most_for_one_task", [2, 100])
def test_take_ordered_is_consistent_across_strategies(
    spark, monkeypatch, most_for_one_task
):
    monkeypatch.setattr(frames, "ROWS_FOR_ONE_TASK", most_for_one_task)
    top_df = frames.take_ordered(spark.range(50).repartition(4), [F.desc("id")], 3)
    assert sorted(row_counter(top_df, "id").elements()) == [47, 48, 49]


@pytest.mark.parametrize("rows", [0, 3, 5, 6])
def test_iter_batches_yields_each_row_once_in_order(spark, rows):
    batches = [
        sorted(row_counter(batch_df, "id"))
        for batch_df in frames.iter_batches(spark.range(rows), "id", 3)
    ]
    assert all(0 < len(batch) <= 3 for batch in batches)
    assert sum(batches, []) == list(range(rows))


def test_materialize_for_join_broadcasts_only_within_size_limit(spark, sql_settings):
    sql_settings(NO_BROADCAST_CONF)
    df, keys_df = spark.range(1000), spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(frames.materialize_for_join(keys_df), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(frames.materialize_for_join(keys_df, max_bytes=100), "id")
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_skew_aware_join_splits_hot_key_when_joining_own_aggregate(
    spark, sql_settings, hot_key
):
    sql_settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    id_col = F.col("id").cast("string")
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(id_col).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        join_key, F.sha2(id_col, 512).alias("text")
    )
    joined_df = frames.skew_aware_join(df, df.groupBy("key").count(), "key", "left")
    assert "skew=true" in get_executed_plan(joined_df)
    assert row_counter(joined_df, "count") == {1: 20_000, hot_key and 10_000: 10_000}


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    plan = get_executed_plan(frames.first_per_key(df, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan


def test_shuffle_partitions_are_capped_then_restored(spark):
    for max_partitions, expected in ((2, "2"), (100, "8")):
        with shuffle_partitions_at_most(spark, max_partitions):
            assert spark.conf.get("spark.sql.shuffle.partitions") == expected
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_partition_overwrite_leaves_other_partitions_untouched(store):
    overwrite_raw_partitions(
        store, a=[make_report("1")], b=[make_report("2")], c=[make_report("3")]
    )
    files_before = list_data_files(store.raw.path)
    versions_before = dict(store.raw.versions().collect())
    overwrite_raw_partitions(store, b=[make_report("4"), make_report("4")], c=[])
    assert row_counter(store.raw.read(), "_partition", "report_key") == {
        ("a", "1"): 1,
        ("b", "4"): 2,
    }
    assert {name[:12] for name in files_before & list_data_files(store.raw.path)} == {
        "_partition=a"
    }
    changed_versions = (
        dict(store.raw.versions().collect()).items() - versions_before.items()
    )
    assert {partition for partition, _ in changed_versions} == {"b", "c"}


@pytest.mark.parametrize("most_named", [1, 100])
def test_reads_unusual_partition_ids_via_filter_and_join(
    store, monkeypatch, most_named
):
    monkeypatch.setattr(tables, "MAX_NAMED_PARTITIONS", most_named)
    overwrite_raw_partitions(
        store, **{name: [make_report(name)] for name in PARTITIONS}
    )
    partitions_df = store.raw.read().where(F.col("report_key").isin(PARTITIONS[3:]))
    assert set(
        row_counter(store.raw.read_partitions(partitions_df), "_partition")
    ) == set(PARTITIONS[3:])


def test_read_partitions_applies_partition_pruning(store):
    overwrite_raw_partitions(store, a=[make_report("1")], b=[make_report("2")])
    partitions_df = frames.create_local_df(
        store.spark, [{"_partition": "a"}], "_partition string"
    )
    assert "PartitionFilters: []" not in get_executed_plan(
        store.raw.read_partitions(partitions_df)
    )


def test_filtering_many_partitions_makes_few_py4j_calls(spark, monkeypatch):
    df = spark.range(3000).select(
        F.format_string("it's ä %d", "id").alias("_partition")
    )
    client = spark.sparkContext._gateway._gateway_client
    thread_ids = []
    original_send = client.send_command

    def send_command_spy(*args, **kwargs):
        thread_ids.append(threading.get_ident())
        return original_send(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", send_command_spy)
        filtered_df = tables.filter_partitions(df, df.limit(2000))
    assert 0 < thread_ids.count(threading.get_ident()) < 1000
    assert filtered_df.count() == 2000
    assert tables.filter_partitions(df, df.limit(0)).isEmpty()
