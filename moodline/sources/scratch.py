"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach it, so what is written there survives the loss of any of them.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from moodline.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_scope_exit_stack: ContextVar[ExitStack | None] = ContextVar("block_exit", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="moodline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temp_folder(spark, parent)


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(
        spark, get_checkpoint_folder(spark)
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing ``short_lived_scratch`` context, or else to the application."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value for the lifetime of the current scratch scope. The caller must check its size."""
    broadcast = spark.sparkContext.broadcast(value)
    if exit_stack := _scope_exit_stack.get():
        exit_stack.callback(broadcast.destroy)
    return broadcast


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up the scratch files and broadcasts that this thread created within the context."""
    with ExitStack() as exit_stack:
        scope_dir = exit_stack.enter_context(
            files.temporary_folder(spark, _current_folder(spark))
        )
        exit_stack.callback(_scope_folder.reset, _scope_folder.set(scope_dir))
        exit_stack.callback(_scope_exit_stack.reset, _scope_exit_stack.set(exit_stack))
        yield


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise a DataFrame in scratch space and read it back, so it can be reused without recomputation."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion instead of waiting for the plan to be garbage collected.

    Only the context that enabled the setting disables it, so contexts may nest or overlap.
    """
    with ExitStack() as exit_stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            exit_stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        yield


def stage_job_result(
    spark: SparkSession, prefix: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step job and clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, prefix)
    with short_lived_scratch(spark), short_lived_shuffles(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
