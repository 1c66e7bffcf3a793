"""Logistic regression using Newton's method, with the gradient and Hessian aggregated in Spark.

With a few dozen features the Hessian is tiny, and Newton's method converges in about six passes over the data where
L-BFGS needs dozens. All hyperparameter combinations and folds share those passes, so a full cross-validated search
needs no more scans than a single fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodline.functions.columns import named_exprs
from moodline.operators.arrow import to_matrix
from moodline.sources.tables import collect_bounded

MAX_ITERATIONS = 100
MAX_WEIGHTS = 10_000

# A fit has converged when the next step's predicted decrease in the objective is below this value.
_TOLERANCE = 1e-11
_MAX_COLLECTED_PARTITIONS = 64


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters. ``penalty`` is the L2 strength on standardised weights. The intercept is not regularised."""

    penalty: float = 0.0
    has_intercept: bool = True


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A logistic regression model. ``weights`` holds the intercept, followed by one weight per unscaled feature."""

    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Unlike matmul, ``einsum`` rounds the same way for every row."""
        return _sigmoid(
            self.weights[0] + np.einsum("ij,j->i", features, self.weights[1:])
        )


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model. ``objective`` is the mean ``log_loss`` over the ``n_rows`` examples plus the L2 penalty."""

    model: LogisticModel
    n_rows: int
    log_loss: float
    objective: float
    n_iterations: int


class _DerivativeSums(NamedTuple):
    """Counts, loss and derivatives summed over the examples at one weight vector. Serialised as a flat array."""

    n_rows: int
    n_positive: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> _DerivativeSums:
        n_weights = math.isqrt(len(packed) - 3)
        gradient, hessian = np.split(packed[3:], [n_weights])
        return cls(
            int(packed[0]),
            int(packed[1]),
            float(packed[2]),
            gradient,
            hessian.reshape(n_weights, n_weights),
        )


def _packed_sums(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Compute the ``_DerivativeSums`` of one batch as a flat array.

    The first column of ``inputs`` must be all ones. If ``weights`` is None, all weights are taken to be zero.
    """
    margin = np.zeros(len(inputs)) if weights is None else inputs @ weights
    probability = _sigmoid(margin)
    loss = (np.logaddexp(0, margin) - labels * margin).sum()
    scaled = inputs * np.sqrt(probability * (1 - probability))[:, None]
    return np.r_[
        len(labels),
        labels.sum(),
        loss,
        (probability - labels) @ inputs,
        (scaled.T @ scaled).ravel(),
    ]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


class _NewtonSolver:
    """Solver state for one model. ``trial`` holds the weights at which the next pass evaluates the derivatives."""

    def __init__(self, params: LogisticParams, holdout: int | None):
        self.setting, self.left_out = params, holdout
        self.trial: np.ndarray | None = None
        self.best: LogisticFit | None = None
        self.variance: np.ndarray | None = None
        self.done = False

    def update(self, sums: _DerivativeSums, iteration: int) -> None:
        """Take a Newton step using the sums at ``trial``, or halve the last step if it increased the objective."""
        n_rows = sums.n_rows
        log_loss, gradient, hessian = (
            total / max(n_rows, 1) for total in (sums.loss, sums.gradient, sums.hessian)
        )
        if self.trial is None:
            self.trial, self.variance = np.zeros(len(gradient)), _sample_variance(
                4 * hessian, n_rows
            )
        ridge = self.setting.penalty * self.variance
        objective = log_loss + float(ridge @ self.trial**2) / 2
        if self.best and objective > self.best.objective + _TOLERANCE:
            self.trial = (self.trial + self.best.model.weights) / 2
            return
        self.best = LogisticFit(
            LogisticModel(self.trial), n_rows, log_loss, objective, iteration
        )

        gradient = gradient + ridge * self.trial
        hessian = hessian + np.diag(ridge)
        is_trainable = np.r_[self.setting.has_intercept, self.variance[1:] > 0] & (
            hessian.diagonal() > 0
        )
        scale = is_trainable / np.sqrt(np.where(is_trainable, hessian.diagonal(), 1))
        # Solve by least squares on the equilibrated Hessian to handle collinear features.
        step = (
            scale
            * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale)[0]
        )
        self.done = gradient @ step / 2 < _TOLERANCE
        self.trial = self.trial - step


def _sample_variance(moments: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute sample variances from the second moments of ``[1, *features]``, treating rounding noise as zero."""
    variance = moments.diagonal() - moments[0] ** 2
    return np.where(
        variance > 1e-12 * moments.diagonal(), variance * n_rows / max(n_rows - 1, 1), 0
    )


def _sum_derivatives(
    examples: DataFrame, solvers: Sequence[_NewtonSolver], pre_aggregate: bool
) -> list[_DerivativeSums]:
    """Sum derivatives for all solvers in one pass. ``pre_aggregate`` merges partial sums in Spark before collecting."""
    trials = [(solver.trial, solver.left_out) for solver in solvers]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            inputs = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["features"])]
            )
            train_sets = {None: (inputs, np.asarray(batch["label"]))}
            for fold in {holdout for _, holdout in trials} - {None}:
                train_sets[fold] = tuple(
                    values[np.asarray(batch["fold"]) != fold]
                    for values in train_sets[None]
                )
            total = total + np.concatenate(
                [
                    _packed_sums(*train_sets[holdout], weights)
                    for weights, holdout in trials
                ]
            )
        if np.ndim(total):
            yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partials = examples.mapInArrow(sum_partition, "slot BIGINT, value DOUBLE")
    sums = (
        partials.groupBy("slot").agg(*named_exprs(value="sum(value)"))
        if pre_aggregate
        else partials
    ).toArrow()
    if len(sums) == 0:
        raise ValueError(
            "logistic regression needs examples of both classes, but there are no examples"
        )
    return [
        _DerivativeSums.unpack(flat)
        for flat in np.split(np.bincount(sums["slot"], sums["value"]), len(solvers))
    ]


def fit_logistic_models(
    examples: DataFrame,
    fit_specs: Sequence[tuple[LogisticParams, int | None]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticFit]:
    """Fit one model per ``(params, holdout)`` pair, where ``holdout`` is the ``fold`` to exclude or None for no fold.

    ``examples`` must have ``label`` and ``features``. It is scanned once per iteration, so cache it. Constant
    features get weight 0.
    """
    solvers = [_NewtonSolver(params, holdout) for params, holdout in fit_specs]
    uses_folds = any(solver.left_out is not None for solver in solvers)
    examples = examples.select("label", "features", *(["fold"] if uses_folds else []))
    pre_aggregate = examples.rdd.getNumPartitions() > _MAX_COLLECTED_PARTITIONS
    for iteration in range(max_iterations + 1):
        active_solvers = [solver for solver in solvers if not solver.done]
        if not active_solvers:
            break
        for solver, sums in zip(
            active_solvers, _sum_derivatives(examples, active_solvers, pre_aggregate)
        ):
            if solver.left_out is None and sums.n_positive in (0, sums.n_rows):
                raise ValueError(
                    "logistic regression needs examples of both classes, but all have the same label"
                )
            solver.update(sums, iteration)
    return [solver.best for solver in solvers]


def fit_logistic(
    examples: DataFrame, params: LogisticParams = LogisticParams()
) -> LogisticFit:
    """Fit one model on all examples."""
    return fit_logistic_models(examples, [(params, None)])[0]


def weights_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return the model's weights as a ``feature_no, weight`` DataFrame, with the intercept as feature 0."""
    return spark.createDataFrame(
        pa.table({"feature_no": np.arange(len(model.weights)), "weight": model.weights})
    )


def to_logistic(weights: DataFrame) -> LogisticModel:
    """Load a model from a ``logreg_weights`` table, which has one row per feature."""
    rows = sorted(
        collect_bounded(
            weights.select("feature_no", "weight"), MAX_WEIGHTS, "a logistic regression"
        )
    )
    if [row.feature_no for row in rows] != list(range(len(rows))):
        raise ValueError(
            "a logistic regression needs exactly one weight for the intercept and for each feature"
        )
    return LogisticModel(np.array([row.weight for row in rows]))
