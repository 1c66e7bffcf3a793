"""Versioned output directories that allow reruns without duplicating rows or deleting data.

Each run adds a version (``version-000001``, ``version-000002``, ...) and readers use the latest. A version is
written to a hidden staging directory and renamed on completion, so a failed run leaves the previous result intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodline.sources import files

Writer = Callable[[str], None]

_PREFIX = "version-"


def publish(spark: SparkSession, base_dir: str, name: str, writer: Writer) -> str:
    """Call ``writer`` on a hidden staging directory, rename it to ``base_dir/name`` and return that path."""
    staging_dir = f"{base_dir}/_writing-{uuid.uuid4().hex}"
    target_dir = f"{base_dir}/{name}"
    writer(staging_dir)
    files.rename(spark, staging_dir, target_dir)
    return target_dir


def list_versions(spark: SparkSession, base_dir: str) -> list[str]:
    """List the version paths in ``base_dir``, oldest first."""
    return [
        f"{base_dir}/{name}" for name in files.child_names(spark, base_dir, _PREFIX)
    ]


def latest_version(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the latest version in ``base_dir``."""
    versions = list_versions(spark, base_dir)
    if not versions:
        raise FileNotFoundError(f"{base_dir} holds no finished result")
    return versions[-1]


def publish_version(spark: SparkSession, base_dir: str, writer: Writer) -> str:
    """Publish the next version in ``base_dir`` and return its path."""
    versions = list_versions(spark, base_dir)
    next_version = int(versions[-1].rpartition(_PREFIX)[2]) + 1 if versions else 1
    return publish(spark, base_dir, f"{_PREFIX}{next_version:06d}", writer)


def store_table(df: DataFrame, base_dir: str) -> DataFrame:
    """Write a DataFrame as the next Parquet version in ``base_dir`` and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish_version(spark, base_dir, df.write.parquet)
    )


def load_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the latest version written by ``store_table``."""
    return spark.read.parquet(latest_version(spark, base_dir))
