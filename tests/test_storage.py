"""Tests for scratch storage, versioned directories, row IDs, train/test splits and skew-safe joins."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodline.functions import sampling
from moodline.operators.joins import Lookup, measure_size, salted_join
from moodline.plans import audits, corpus
from moodline.session import run_concurrently
from moodline.sources import files, scratch, versions
from moodline.sources.tables import read_table, repartition_small_scan
from tests.support import (
    assert_same_rows,
    broadcast_limit,
    physical_plan,
    to_sorted_rows,
)


def fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a SparkSession stub with the given master and checkpoint directory setting."""
    folders = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_SETTING: checkpoint_dir}
    )


def test_scratch_uses_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_folder(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(scratch.get_checkpoint_folder(fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(fake_session("yarn", None))


def test_stage_writes_under_checkpoint_dir(spark):
    staged = scratch.stage(spark.range(5), "numbers")
    assert staged.count() == 5
    assert all(
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in staged.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    long_lived_df = scratch.stage(spark.range(2), "lasting")
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.stage(spark.range(3), "passing").inputFiles()
        assert files.exists(spark, temp_files[0])
    assert not files.exists(spark, temp_files[0]) and long_lived_df.count() == 2


def test_staged_job_result_survives_cleanup_of_intermediate_tables_and_broadcasts(
    spark,
):
    resources = []

    def job():
        (staged,) = run_concurrently(
            spark, lambda: scratch.stage(spark.range(6), "step")
        )
        resources.extend(
            [staged.inputFiles()[0], scratch.scratch_broadcast(spark, "value")]
        )
        return staged.groupBy(staged["id"] % 2).count().toDF("side", "n")

    conf_before = spark.conf.getAll
    assert to_sorted_rows(scratch.stage_job_result(spark, "outcome", job)) == [
        (0, 3),
        (1, 3),
    ]
    assert (
        not files.exists(spark, resources[0]) and not resources[1]._jbroadcast.isValid()
    )
    assert {
        value
        for name, value in spark.conf.getAll.items()
        if conf_before.get(name) != value
    } <= {"false"}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("made-up failure")

    with pytest.raises(FileNotFoundError):
        versions.load_table(spark, str(tmp_path))
    first_version = versions.store_table(spark.range(2), str(tmp_path))
    with pytest.raises(OSError, match="made-up"):
        versions.publish_version(spark, str(tmp_path), write_then_fail)
    assert versions.load_table(spark, str(tmp_path)).count() == 2
    versions.store_table(spark.range(3), str(tmp_path))
    assert (
        first_version.count(),
        versions.load_table(spark, str(tmp_path)).count(),
    ) == (2, 3)


def test_row_ids_are_unique_and_stable(spark, data_dir, tmp_path):
    tweets_with_ids = audits.assign_row_id(spark, data_dir, str(tmp_path))
    assert_same_rows(
        tweets_with_ids.drop("row_id"), read_table(spark, data_dir, "audited_tweets")
    )
    assert (
        tweets_with_ids.select("row_id").dropna().distinct().count()
        == tweets_with_ids.count()
    )
    assert_same_rows(
        versions.load_table(spark, str(tmp_path)).repartition(3), tweets_with_ids
    )


def test_train_test_split_is_70_30_and_deterministic_per_tweet(spark, data_dir):
    split = corpus.split_train_test(spark, data_dir)
    split_by_id = dict(split.select("item_id", "side").collect())
    assert len(split_by_id) == read_table(spark, data_dir, "labelled_tweets").count()
    assert abs(
        list(split_by_id.values()).count("train") - 0.7 * len(split_by_id)
    ) <= 2 * math.sqrt(len(split_by_id))
    subset = spark.createDataFrame(
        [(item_id,) for item_id in sorted(split_by_id)[::-3]], "id BIGINT"
    )
    assert set(
        map(tuple, subset.select("id", sampling.side(subset["id"])).collect())
    ) <= set(split_by_id.items())
    assert to_sorted_rows(
        corpus.split_train_test(spark, data_dir, seed=1)
    ) != to_sorted_rows(split)


def test_folds_are_evenly_sized_within_training_set(spark):
    train = spark.range(0, 500_000, 10).filter(sampling.is_train(F.col("id")))
    assert dict(
        train.groupBy(sampling.fold(F.col("id"))).count().collect()
    ) == pytest.approx(dict.fromkeys(range(5), 7000), rel=0.05)


def test_repartitions_only_scans_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 100, 1, 1).write.parquet(f"{tmp_path}/only one")
    spark.range(0, 10 * cores, 1, cores).write.parquet(f"{tmp_path}/many")
    assert (
        repartition_small_scan(
            spark.read.parquet(f"{tmp_path}/only one")
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in physical_plan(
        repartition_small_scan(spark.read.parquet(f"{tmp_path}/many"))
    )


def test_measure_size_reports_uncompressed_bytes(spark):
    df = spark.sql(
        "SELECT repeat('é', 500), array_repeat(0D, 100), array(struct(repeat('x', 200))) FROM range(10)"
    )
    n_rows, n_bytes = measure_size(df.toDF("text", "vector", "nested"))
    assert n_rows == 10 and 20_000 <= n_bytes <= 22_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_returns_same_rows_with_and_without_broadcast(spark, how):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = spark.range(7, 3000, 5).selectExpr("id AS key", "-id AS value")
    with broadcast_limit(spark, 1000):
        large_lookup = Lookup(lookup_df, "key")
    assert not large_lookup.is_small and "SortMergeJoin" in physical_plan(
        large_lookup.join(df, how)
    )
    for lookup in (large_lookup, Lookup(lookup_df, "key")):
        assert_same_rows(lookup.join(df, how), df.join(lookup_df, "key", how))


def test_lookup_size_includes_binary_keys_and_hash_table_overhead(spark):
    digests = spark.range(100).selectExpr("unhex(md5(string(id))) AS digest")
    assert measure_size(digests) == (100, 3200)
    with broadcast_limit(spark, 10_000):
        assert (
            not Lookup(digests, "digest").is_small
            and Lookup(digests.limit(70), "digest").is_small
        )


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 16).selectExpr("id div 8000 AS key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(skewed_df, spark.range(3).toDF("key"), ["key"])
        partition_sizes = [
            n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 3000
