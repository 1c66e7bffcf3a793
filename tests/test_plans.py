"""Tests for the physical plan properties that scalability depends on."""

import re

from moodline.operators.groups import top_n_per_group, deduplicate_with_counts
from moodline.plans import corpus, thresholds
from moodline.sources.feeds import read_feed
from moodline.sources.tables import read_labelled
from tests.support import physical_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "PushedFilters: [In(sentiment, [0,1])]" in physical_plan(
        read_labelled(spark, data_dir)
    )
    assert "ReadSchema: struct<value:string>" in physical_plan(
        read_feed(spark, data_dir).select("text")
    )
    assert "ReadSchema: struct<item_id:bigint,sentiment:int>" in physical_plan(
        corpus.split_train_test(spark, data_dir)
    )


def test_score_windows_are_partitioned_by_slice(spark, data_dir):
    plan = physical_plan(thresholds.f1_bucketed(spark, data_dir))
    score_windows = [
        window
        for window in re.findall(r"windowspecdefinition\((.*?)specified", plan)
        if "score#" in window
    ]
    assert score_windows and all("slice#" in window for window in score_windows)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(top_n_per_group(df, ["side"], "id", 3, "place")),
    )


def test_deduplicate_with_counts_keeps_multiple_partitions(spark):
    deduplicated = deduplicate_with_counts(
        spark.range(300).selectExpr("string(id % 100) AS text")
    )
    assert deduplicated.rdd.getNumPartitions() == 8
    assert {row.n_rows for row in deduplicated.collect()} == {3}
