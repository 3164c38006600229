"""A small feed-forward network with dropout and class weighting, which MLlib's perceptron lacks.

Training is data-parallel, using iterative parameter mixing (McDonald, Hall and Mann, 2010). In each
epoch, every replica starts from the same weights and runs mini-batch Adam on its own shard, and the
results are averaged. Each epoch is therefore one Spark job, regardless of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.models.scaling import (
    Scaler,
    validate_scaler_type,
    compress,
    fit_scaler,
    with_scaled_inputs,
)
from burstlens.models.shards import (
    Measure,
    ShardMeasure,
    list_column_to_matrix,
    sharded,
)
from burstlens.models.splits import Split

ACTIVATIONS = ("relu",)

# Adam defaults: beta1 and beta2 (moment decay rates), and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


class EpochLoss(NamedTuple):
    """Mean training loss during an epoch (with dropout) and mean validation loss after it."""

    epoch: int
    train_loss: float
    val_loss: float


@dataclass(frozen=True)
class NetworkArchitecture:
    """Layer widths from the input to the single output. Methods use a flat parameter vector."""

    widths: Sequence[int]

    def initial(self, rng: np.random.Generator) -> np.ndarray:
        """Return uniformly distributed initial parameters, scaled by 1 / sqrt(fan-in)."""
        shapes = pairwise(self.widths)
        return np.concatenate(
            [rng.uniform(-1, 1, (n + 1) * m) / np.sqrt(n) for n, m in shapes]
        )

    def unpack(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Split the parameters into one weight matrix per layer, with biases in the last row."""
        shapes = [(n + 1, m) for n, m in pairwise(self.widths)]
        parts = np.split(parameters, np.cumsum([n * m for n, m in shapes])[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def logits(self, parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass without dropout and return one logit per row of ``inputs``."""
        *hidden, output = self.unpack(parameters)
        for layer in hidden:
            inputs = np.maximum(inputs @ layer[:-1] + layer[-1], 0)
        return (inputs @ output[:-1] + output[-1]).ravel()

    def loss_and_gradient(
        self,
        parameters: np.ndarray,
        batch: np.ndarray,
        event_weight: float,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Return the total loss and the mean-loss gradient for a batch of (inputs, target) rows."""
        layers = self.unpack(parameters)
        targets = batch[:, -1]
        activations, masks = [batch[:, :-1]], []
        for layer in layers[:-1]:
            z = activations[-1] @ layer[:-1] + layer[-1]
            masks.append(((z > 0) & (rng.random(z.shape) >= dropout)) / (1 - dropout))
            activations.append(z * masks[-1])
        logits = (activations[-1] @ layers[-1][:-1] + layers[-1][-1]).ravel()
        probs = (1 + np.tanh(logits / 2)) / 2
        delta = np.where(targets == 1, event_weight * (probs - 1), probs)[
            :, None
        ] / len(batch)
        gradients = []
        for layer, activation in zip(reversed(layers), reversed(activations)):
            gradients = [(activation.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            if masks:
                delta = delta @ layer[:-1].T * masks.pop()
        return _weighted_cross_entropy(logits, targets, event_weight), np.concatenate(
            gradients
        )


@dataclass(frozen=True)
class NetworkModel:
    """A fitted network and its scaler. Predicts an event when ``logit`` is at least 0."""

    family: ClassVar[str] = "neural_net"
    features: Sequence[str]
    scaling: Scaler
    widths: Sequence[int]
    parameters: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        network = NetworkArchitecture(self.widths)
        parameters = np.array(self.parameters)

        @F.arrow_udf("double")
        def logit(inputs: pa.Array) -> pa.Array:
            return pa.array(
                network.logits(
                    parameters, list_column_to_matrix(inputs, network.widths[0])
                )
            )

        scored_df = with_scaled_inputs(df, self.features, self.scaling).withColumn(
            "logit", logit("inputs")
        )
        return scored_df.selectExpr(
            *df.columns, "logit", "int(logit >= 0) AS prediction"
        )


@dataclass(frozen=True)
class NeuralNet:
    """Neural network estimator with its architecture and training hyperparameters.

    Each of the ``replicas`` runs as one task. An Adam step changes a weight by at most roughly the
    learning rate, so a replica with only a few hundred rows needs a rate near 0.01 to learn.
    """

    name: ClassVar[str] = NetworkModel.family
    hidden_layers: int = 2
    hidden_size: int = 8
    activation: str = "relu"
    dropout: float = 0.2
    event_weight: float = 3.0
    epochs: int = 10
    learning_rate: float = 0.0001
    batch_size: int = 64
    replicas: int = 8
    scaling: str = "standard"
    val_share: float = 0.2
    test_share: float = 0.1
    seed: int = 4583

    def __post_init__(self) -> None:
        validate_scaler_type(self.scaling)
        if self.activation.lower() not in ACTIVATIONS:
            raise ValueError(
                f"activation must be one of {ACTIVATIONS}, not {self.activation!r}"
            )
        for name in (
            "hidden_layers",
            "hidden_size",
            "epochs",
            "batch_size",
            "replicas",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    def fit(
        self,
        split: Split,
        features: Sequence[str],
        on_epoch: Callable[[EpochLoss], None],
    ) -> NetworkModel:
        """Fit the scaler and weights on the training set; the validation set is only evaluated."""
        train_df, val_df = (
            compress(split.part(name), features) for name in ("train", "val")
        )
        train_size = split.sizes["train"]
        val_size = split.sizes["val"]
        scaler = fit_scaler(train_df, features, self.scaling)
        network = NetworkArchitecture(
            [len(features), *[self.hidden_size] * self.hidden_layers, 1]
        )
        parameters = network.initial(np.random.default_rng(self.seed))
        state = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        steps, columns = 0.0, [*features, "target"]
        with (
            sharded(scaler.apply(train_df), self.replicas, columns) as train_shards,
            sharded(scaler.apply(val_df), self.replicas, columns) as val_shards,
        ):
            for epoch in range(self.epochs):
                totals = train_shards.total_by_shard(
                    self._epoch(network, state, steps, epoch)
                )
                train_loss, steps, *averaged_state = totals / train_size
                state = np.reshape(averaged_state, state.shape)
                (val_loss,) = (
                    val_shards.total(self._validation(network, state[0])) / val_size
                )
                on_epoch(EpochLoss(epoch, float(train_loss), float(val_loss)))
        return NetworkModel(features, scaler, network.widths, state[0].tolist())

    def _epoch(
        self, network: NetworkArchitecture, state: np.ndarray, steps: float, epoch: int
    ) -> ShardMeasure:
        """Build a function that trains one replica for one epoch.

        It returns the total loss, followed by the step count and state weighted by the row count.
        """
        seed = self.seed
        lr = self.learning_rate
        batch_size = self.batch_size
        event_weight = self.event_weight
        dropout = self.dropout

        def train_replica(blocks: Iterator[np.ndarray], shard: int) -> np.ndarray:
            rng = np.random.default_rng([seed, epoch, shard])
            (parameters, exp_avg, exp_avg_sq), step, total_loss, num_rows = (
                state,
                steps,
                0.0,
                0,
            )
            for batch in _shuffled_batches(blocks, batch_size, rng):
                loss, gradient = network.loss_and_gradient(
                    parameters, batch, event_weight, dropout, rng
                )
                step = step + 1
                total_loss = total_loss + loss
                num_rows = num_rows + len(batch)
                exp_avg = _MEAN_DECAY * exp_avg + (1 - _MEAN_DECAY) * gradient
                exp_avg_sq = (
                    _SQUARE_DECAY * exp_avg_sq + (1 - _SQUARE_DECAY) * gradient**2
                )
                denominator = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + _GUARD
                parameters = (
                    parameters - lr * exp_avg / (1 - _MEAN_DECAY**step) / denominator
                )
            replica_state = np.concatenate([[step], parameters, exp_avg, exp_avg_sq])
            return np.concatenate([[total_loss], num_rows * replica_state])

        return train_replica

    def _validation(
        self, network: NetworkArchitecture, parameters: np.ndarray
    ) -> Measure:
        event_weight = self.event_weight

        def compute_loss(matrix: np.ndarray) -> np.ndarray:
            logits = network.logits(parameters, matrix[:, :-1])
            return np.array(
                [_weighted_cross_entropy(logits, matrix[:, -1], event_weight)]
            )

        return compute_loss


def _shuffled_batches(
    blocks: Iterator[np.ndarray], batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    for block in blocks:
        yield from np.split(
            rng.permutation(block), range(batch_size, len(block), batch_size)
        )


def _weighted_cross_entropy(
    logits: np.ndarray, targets: np.ndarray, event_weight: float
) -> float:
    positive_loss = np.logaddexp(0, -logits)
    negative_loss = np.logaddexp(0, logits)
    return np.where(targets == 1, event_weight * positive_loss, negative_loss).sum()
