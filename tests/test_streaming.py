"""Tests that stops, restarts and replayed micro-batches do not change a stream's final output."""

import os
import threading

import pyarrow.parquet as pq
import pytest
from moodline.models.scoring import Scorer
from moodline.plans import shared_sql
from moodline.sources import feeds
from moodline.sources.tables import read_table, table_path

OLD_TIMESTAMP = 1_000_000_000
SCORED_FEED = shared_sql.scored(shared_sql.FEED)


@pytest.fixture(scope="module")
def scorer(spark, data_dir):
    return Scorer.pretrained(spark, data_dir)


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """Return the feed as a stream of three micro-batches, each containing lines from every day."""
    lines = pq.read_table(table_path(data_dir, "tweet_stream"))
    (tmp_path / "feed").mkdir()
    for part in range(3):
        pq.write_table(
            lines.take(list(range(part, len(lines), 3))),
            tmp_path / f"feed/{part}.parquet",
        )
    return feeds.captured_stream(spark, f"{tmp_path}/feed", files_per_batch=1)


@pytest.fixture
def places(tmp_path):
    return f"{tmp_path}/output", f"{tmp_path}/progress"


def test_socket_feed_schema_matches_text_feed(spark, tmp_path):
    """Defining the stream does not open a connection, so a fake host is enough."""
    socket_feed = feeds.open_feed(spark, "socket://feed.invalid:9")
    assert (
        socket_feed.isStreaming
        and socket_feed.dtypes == feeds.open_feed(spark, str(tmp_path)).dtypes
    )
