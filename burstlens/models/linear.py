"""A linear support vector classifier on compressed and scaled features.

MLlib has no squared hinge loss, so it is minimized here with Newton's method (Keerthi and DeCoste,
2005). Each step needs only aggregates whose size depends on the number of features alone. All folds
and penalties in a grid search are updated in the same pass, so the whole search takes about as many
passes over the data as its slowest fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions.stats import double
from burstlens.models.metrics import CONFUSION_CELLS
from burstlens.models.scaling import (
    Scaler,
    validate_scaler_type,
    compress,
    fit_scalers,
    with_scaled_inputs,
)
from burstlens.models.search import FoldCounts, SearchSettings, Setting
from burstlens.models.shards import Shards, sharded
from burstlens.models.splits import Folds
from burstlens.operators.ordering import NumberedRows

# The loss is quadratic in the slack up to the smoothing threshold and linear beyond it. Hinge loss
# has no quadratic region, so it is approximated by gradually reducing the smoothing (Chapelle, 2007).
_INITIAL_SMOOTHING = {"squared_hinge": np.inf, "hinge": 2.0}
_FINAL_SMOOTHING = 0.005

LOSSES = tuple(_INITIAL_SMOOTHING)

# A row's role in a fit: unused, training or evaluation.
_UNUSED, _TRAINS, _SCORED = range(3)

# Line search step sizes, as fractions of the Newton step, all evaluated in one pass.
_STEP_SIZES = np.array([1.0, 0.5, 0.2, 0.05])
_MAX_PASSES = 500
_RELATIVE_GAP = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear classifier with its scaler; a positive ``margin`` predicts an event."""

    family: ClassVar[str] = "linear_svc"
    features: Sequence[str]
    scaling: Scaler
    weights: Sequence[float]
    intercept: float

    def predict(self, rows: DataFrame) -> DataFrame:
        terms = " + ".join(
            f"{double(weight)} * inputs[{i}]" for i, weight in enumerate(self.weights)
        )
        return (
            with_scaled_inputs(rows, self.features, self.scaling)
            .selectExpr(*rows.columns, f"{terms} + {double(self.intercept)} AS margin")
            .selectExpr("*", "int(margin > 0) AS prediction")
        )

    def objective(self, rows: DataFrame, c: float) -> float:
        """Return the L2 penalty plus ``c`` times the total squared hinge loss.

        The penalty is half the squared norm of the weights, including the intercept.
        """
        slack_expr = "greatest(0D, 1 - if(target = 1, margin, -margin))"
        (loss,) = self.predict(rows).agg(F.expr(f"sum(pow({slack_expr}, 2))")).first()
        return (
            sum(weight**2 for weight in (*self.weights, self.intercept)) / 2 + c * loss
        )


@dataclass(frozen=True)
class LinearSvc:
    """Linear SVC estimator over a grid of penalties ``c`` and losses, with one scaler per fit.

    A fit whose training rows contain only one class always predicts that class.
    """

    name: ClassVar[str] = LinearModel.family
    c: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
    losses: Sequence[str] = ("squared_hinge",)
    scaling: str = "standard"
    search: SearchSettings = SearchSettings(metric="f1", seed=4583)

    def __post_init__(self) -> None:
        validate_scaler_type(self.scaling)
        if unknown := sorted(set(self.losses) - set(LOSSES)):
            raise ValueError(f"a loss must be one of {LOSSES}, not {unknown}")
        if min(self.c) <= 0:
            raise ValueError("c must be positive")

    @property
    def settings(self) -> list[Setting]:
        grid = product(sorted(set(self.c)), self.losses)
        return [{"c": float(c), "loss": loss} for c, loss in grid]

    def cross_validate(self, folds: Folds, features: Sequence[str]) -> list[FoldCounts]:
        roles = [
            f"if(fold = {fold}, {_SCORED}, if({folds.trains(fold)}, {_TRAINS}, {_UNUSED}))"
            for fold in range(folds.count)
        ]
        with _prepare_fits(
            folds.rows, self.search, features, self.scaling, roles
        ) as fits:
            counts = fits.confusion(fits.solve(self.settings))
        return [
            (config_id, fold, *map(int, counts[fold, config_id]))
            for fold, config_id in np.ndindex(counts.shape[:2])
        ]

    def fit(
        self, train: NumberedRows, features: Sequence[str], setting: Setting
    ) -> LinearModel:
        with _prepare_fits(train.rows, self.search, features, self.scaling) as fits:
            return fits.model(fits.solve([setting])[0, 0])


def minimize_squared_hinge(
    train: NumberedRows, features: Sequence[str], c: float
) -> LinearModel:
    """Fit the model that minimizes :meth:`LinearModel.objective` on standardized features."""
    with _prepare_fits(train.rows, SearchSettings(), features, "standard") as fits:
        return fits.model(fits.newton([(0, {"c": c, "loss": "squared_hinge"})])[0])


@contextmanager
def _prepare_fits(
    rows: DataFrame,
    search: SearchSettings,
    features: Sequence[str],
    scaling: str,
    roles: Sequence[str] = (f"{_TRAINS}",),
) -> Iterator[_ShardedFits]:
    """Shard the rows and compute each fit's scaler, row count and event count.

    ``roles`` has one SQL expression per fit, giving each row's role in that fit.
    """
    role_cols = [f"role{fit_id}" for fit_id in range(len(roles))]
    columns = [*features, "target", *map(" AS ".join, zip(roles, role_cols)), "row_pos"]
    num_shards = search.shards_per_fit(rows.sparkSession)
    with sharded(compress(rows, features), num_shards, columns) as shards:
        explode_expr = f"posexplode(array({', '.join(role_cols)})) AS (fit, role)"
        train_df = shards.rows.selectExpr("*", explode_expr).filter(f"role = {_TRAINS}")
        fit_counts = (
            train_df.groupBy("fit").agg(F.count("*"), F.sum("target")).collect()
        )
        row_counts = {fit_id: count for fit_id, count, _ in fit_counts}
        event_counts = {fit_id: total for fit_id, _, total in fit_counts}
        yield _ShardedFits(
            shards,
            features,
            fit_scalers(train_df, features, scaling),
            row_counts,
            event_counts,
        )


def _build_design_matrix(
    matrix: np.ndarray, fit_id: int, role: int, scaling: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and targets for a shard's rows with the given role in a fit.

    The design matrix holds the scaled features followed by an intercept column of ones.
    """
    centres, scales = scaling.T
    num_features = len(centres)
    subset = matrix[matrix[:, num_features + 1 + fit_id] == role]
    inputs = np.column_stack(
        [(subset[:, :num_features] - centres) / scales, np.ones(len(subset))]
    )
    return inputs, subset[:, num_features]


def _compute_loss_moments(
    signed_inputs: np.ndarray, weights: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the sums over margin-violating rows that determine the loss and its derivatives.

    Returns the Gram matrix of (signed inputs, slack) over the quadratic region of the loss, plus a
    final row with the sums of (signed inputs, loss) over the linear region.
    """
    slack = 1 - signed_inputs @ weights
    is_linear = slack >= smoothing
    is_quadratic = (slack > 0) & ~is_linear
    quadratic_rows = np.column_stack([signed_inputs[is_quadratic], slack[is_quadratic]])
    linear_sums = np.append(
        signed_inputs[is_linear].sum(axis=0), (slack[is_linear] - smoothing / 2).sum()
    )
    return np.vstack([quadratic_rows.T @ quadratic_rows, linear_sums])


@dataclass(frozen=True)
class _ShardedFits:
    """Several fits over the same shards. The last element of a weight vector is the intercept."""

    shards: Shards
    features: Sequence[str]
    scalings: Mapping[int, Scaler]
    sizes: Mapping[int, int]
    events: Mapping[int, int]

    def model(self, solution: np.ndarray) -> LinearModel:
        *weights, intercept = solution.tolist()
        return LinearModel(self.features, self.scalings[0], weights, intercept)

    def solve(self, settings: Sequence[Setting]) -> np.ndarray:
        """Solve for the weights of every (fit, setting) pair."""
        weights = np.zeros((len(self.sizes), len(settings), len(self.features) + 1))
        for fit_id, event_count in self.events.items():
            weights[fit_id, :, -1] = 1 if event_count else -1
        two_class_fits = [
            fit_id
            for fit_id, size in sorted(self.sizes.items())
            if 0 < self.events[fit_id] < size
        ]
        solutions = self.newton(list(product(two_class_fits, settings)))
        weights[two_class_fits] = np.reshape(solutions, weights[two_class_fits].shape)
        return weights

    def newton(self, problems: Sequence[tuple[int, Setting]]) -> list[np.ndarray]:
        """Run Newton's method for every (fit, setting) pair, sharing each pass over the data."""
        initial_weights = np.zeros((1, len(self.features) + 1))
        states = [
            _OptimizerState(
                fit_id,
                setting["c"],
                _INITIAL_SMOOTHING[setting["loss"]],
                initial_weights,
            )
            for fit_id, setting in problems
        ]
        for _ in range(_MAX_PASSES):
            active = [state for state in states if not state.converged]
            if not active:
                return [state.weights for state in states]
            trials = [
                (state.fit, state.bend, weights)
                for state in active
                for weights in state.trials
            ]
            moments = iter(self._violator_moments(trials))
            for state in active:
                state.advance([next(moments) for _ in state.trials])
        raise RuntimeError(
            f"the linear classifier did not converge in {_MAX_PASSES} passes"
        )

    def confusion(self, weights: np.ndarray) -> np.ndarray:
        """Compute confusion counts for every (fit, setting) pair on the fit's evaluation rows."""
        scalings = self._scaling_arrays()

        def compute_shard_confusion(matrix: np.ndarray) -> np.ndarray:
            counts = np.zeros((*weights.shape[:2], len(CONFUSION_CELLS)))
            for fit_id, scaling in scalings.items():
                inputs, targets = _build_design_matrix(matrix, fit_id, _SCORED, scaling)
                predicted = inputs @ weights[fit_id].T > 0
                for cell, (target, prediction) in enumerate(CONFUSION_CELLS.values()):
                    counts[fit_id, :, cell] = (
                        predicted[targets == target] == prediction
                    ).sum(axis=0)
            return counts

        return self.shards.total(compute_shard_confusion).reshape(
            *weights.shape[:2], len(CONFUSION_CELLS)
        )

    def _violator_moments(
        self, trials: Sequence[tuple[int, float, np.ndarray]]
    ) -> np.ndarray:
        """Sum :func:`_compute_loss_moments` over the training rows per (fit, smoothing, weights)."""
        scalings = self._scaling_arrays()
        gram_size = len(self.features) + 2
        shape = (len(trials), gram_size + 1, gram_size)

        def compute_shard_moments(matrix: np.ndarray) -> np.ndarray:
            moments = np.zeros(shape)
            for fit_id in {fit_id for fit_id, *_ in trials}:
                inputs, targets = _build_design_matrix(
                    matrix, fit_id, _TRAINS, scalings[fit_id]
                )
                signed_inputs = inputs * (2 * targets - 1)[:, None]
                for i, (trial_fit_id, smoothing, weights) in enumerate(trials):
                    if trial_fit_id == fit_id:
                        moments[i] = _compute_loss_moments(
                            signed_inputs, weights, smoothing
                        )
            return moments

        return self.shards.total(compute_shard_moments).reshape(shape)

    def _scaling_arrays(self) -> dict[int, np.ndarray]:
        return {
            fit_id: np.array(
                [(scaler.centres[name], scaler.spreads[name]) for name in self.features]
            )
            for fit_id, scaler in self.scalings.items()
        }


@dataclass
class _OptimizerState:
    """State of one optimization: the best weights so far and the ``trials`` to evaluate next."""

    fit: int
    c: float
    bend: float
    trials: np.ndarray
    weights: np.ndarray | None = None
    objective: float = np.inf
    converged: bool = False

    def advance(self, moments: Sequence[np.ndarray]) -> None:
        """Accept the best trial if it lowers the objective, then generate the next trials."""
        quadratic_coef = 1 if np.isinf(self.bend) else 1 / (2 * self.bend)
        losses = np.array(
            [quadratic_coef * sums[-2, -1] + sums[-1, -1] for sums in moments]
        )
        objectives = (self.trials**2).sum(axis=1) / 2 + self.c * losses
        best = int(np.argmin(objectives))
        if objectives[best] < self.objective:
            self.weights, self.objective = self.trials[best], objectives[best]
            gram = 2 * quadratic_coef * moments[best][:-2]
            linear_sums = moments[best][-1, :-1]
            gradient = self.weights - self.c * (gram[:, -1] + linear_sums)
            step = -np.linalg.solve(
                np.eye(len(gradient)) + self.c * gram[:, :-1], gradient
            )
            # The objective is 1-strongly convex, so the gradient norm bounds the optimality gap.
            self.converged = gradient @ gradient / 2 <= _RELATIVE_GAP * self.objective
        else:
            step = (self.trials[-1] - self.weights) / 4
            self.converged = (
                np.abs(step).max() <= _RELATIVE_GAP * np.abs(self.weights).max()
            )
        self.trials = self.weights + np.outer(_STEP_SIZES, step)
        if self.converged and _FINAL_SMOOTHING < self.bend < np.inf:
            self.bend, self.trials = self.bend / 5, self.weights[None]
            self.objective, self.converged = np.inf, False
