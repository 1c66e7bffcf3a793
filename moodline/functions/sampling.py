"""Deterministic random splits based only on a row's id and a seed.

``randomSplit`` depends on partitioning, so a rerun or task retry can assign a row to a different split and leak a
stored model's training rows into the test set. Hashing the id keeps the assignment stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.7
FOLDS = 5

# Describes the default ``is_train`` split in the model cards of models trained on it.
TRAIN_SPLIT_DESCRIPTION = f"training side of share {TRAIN_FRACTION} and seed {SEED}"

_SPLIT_BUCKETS = 1_000_000


def _hash_bucket(row_id: Column, salt: str, seed: int, n_buckets: int) -> Column:
    """Hash an id to a bucket from 0 to ``n_buckets - 1``. Different salts give independent assignments."""
    return F.pmod(
        F.xxhash64(F.lit(f"{salt}:{seed}"), row_id.cast("bigint")), F.lit(n_buckets)
    )


def is_train(
    row_id: Column, fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return true for ids in the training split, which holds about ``fraction`` of all ids."""
    return (
        _hash_bucket(row_id, "train", seed, _SPLIT_BUCKETS) < fraction * _SPLIT_BUCKETS
    )


def side(row_id: Column, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """Return the split an id belongs to: ``train`` or ``test``."""
    return F.when(is_train(row_id, fraction, seed), "train").otherwise("test")


def fold(row_id: Column, n_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return the zero-based cross-validation fold of an id."""
    return _hash_bucket(row_id, "fold", seed, n_folds).cast("int")
