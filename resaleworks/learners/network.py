"""Data-parallel training of a small fully connected regression network, which Spark ML lacks.

Each pass is one Spark job: every task starts from the same weights and runs mini-batch AdamW on
its own shard, then the results are averaged (local SGD). Tasks are stateless between passes, so
any failed task can be retried.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleworks.functions.draws import SEED, uniform
from resaleworks.functions.numbers import round_statistic
from resaleworks.learners.base import TrainingSets, repartition_examples
from resaleworks.operators.features import FittedPreprocessor
from resaleworks.runtime import run_concurrently, materialize
from resaleworks.schemas import CATEGORICALS, NUMERICS

VALIDATION_FRACTION = 0.1
# Stop after this many consecutive epochs fail to improve the best loss by EARLY_STOPPING_MIN_DELTA.
EARLY_STOPPING_PATIENCE = 25
EARLY_STOPPING_MIN_DELTA = 1e-5
WEIGHT_DECAY = 1e-4
# Averaged weights advance by only one task's worth of steps per epoch, so more partitions need
# more epochs. Beyond `TARGET_PARTITIONS`, shard size increases instead, up to a task's memory limit.
TARGET_PARTITIONS = 8
MAX_SHARD_ROWS = 400_000
# Maximum fan-in when summing task results; larger counts go through intermediate aggregation tasks.
MAX_RESULTS = 64
# Number of rows converted from sparse to dense vectors at a time.
DENSE_ROWS = 2048


@dataclass(frozen=True)
class NetworkModel:
    """A fitted network with all layer weights in one flat array; `epochs` is the number run."""

    family: ClassVar[str] = "network"
    prep: FittedPreprocessor
    hidden: Sequence[int]
    weights: Sequence[float]
    label_scale: float
    epochs: int

    def transform(self, rows: DataFrame) -> DataFrame:
        layers = _unflatten_weights(
            np.array(self.weights), (self.prep.width, *self.hidden, 1)
        )

        def predict(features: pa.Array) -> pa.Array:
            return pa.array(
                _predict_batch(layers, pa.RecordBatch.from_struct_array(features))
            )

        standardized_score = F.arrow_udf(predict, "double")("vector")
        score = standardized_score * self.label_scale + self.prep.mean_label
        return self.prep.encode(rows).select(*rows.columns, score.alias("score"))

    def save(self, spark: SparkSession, folder: str) -> dict:
        return {
            name: getattr(self, name)
            for name in ("hidden", "weights", "label_scale", "epochs")
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, prep: FittedPreprocessor, saved: dict
    ) -> NetworkModel:
        return cls(prep, **saved)


@dataclass(frozen=True)
class EncodedExamples:
    """A training set's sparse feature vectors, with standardized labels in the `goal` column."""

    rows: DataFrame
    label_scale: float


@dataclass(frozen=True)
class ShardedExamples:
    """Examples randomly distributed across `tasks` partitions."""

    rows: DataFrame
    tasks: int


def prepare(training_sets: TrainingSets) -> dict[tuple, EncodedExamples]:
    """Encode each training set. Resampled rows share their source row's train/validation split."""

    def encode(key: tuple) -> EncodedExamples:
        prep = training_sets.preprocessing[key]
        df = training_sets.only(key)
        label_scale = round_statistic(
            df.agg(F.stddev_pop(F.log1p("label"))).first()[0] or 1.0
        )
        encoded_df = prep.encode(df).select(
            "row_id",
            "label",
            "vector.*",
            ((F.log1p("label") - prep.mean_label) / label_scale)
            .cast("float")
            .alias("goal"),
            (uniform(SEED, "validation", "row_id") < VALIDATION_FRACTION).alias(
                "validates"
            ),
        )
        return EncodedExamples(encoded_df, label_scale)

    keys = list(training_sets.preprocessing)
    return dict(
        zip(keys, run_concurrently(training_sets.rows.sparkSession, encode, keys))
    )


def fit(
    examples: EncodedExamples,
    prep: FittedPreprocessor,
    epochs: int,
    hidden: Sequence[int],
    learning_rate: float,
    batch_rows: int,
    shard_rows: int,
    epochs_per_pass: int,
) -> NetworkModel:
    """Train for up to `epochs` epochs and keep the weights with the best validation loss.

    Each task trains on about `shard_rows` rows, or more for large training sets. Weights are
    averaged every `epochs_per_pass` epochs.
    """
    partition_rows = max(
        min(math.ceil(prep.rows / TARGET_PARTITIONS), MAX_SHARD_ROWS), shard_rows
    )
    sharded_df = materialize(
        repartition_examples(examples.rows, prep.rows, partition_rows).drop(
            "row_id", "label"
        )
    )
    shards = ShardedExamples(
        sharded_df.persist(), math.ceil(prep.rows / partition_rows)
    )
    layer_sizes = (prep.width, *hidden, 1)
    pass_epochs = min(epochs, epochs_per_pass)
    first_pass = _TrainingPass(
        layer_sizes,
        learning_rate,
        batch_rows,
        pass_epochs,
        _initialize_state(layer_sizes),
    )
    best_loss = math.inf
    best_epoch = 0
    best_weights = first_pass.state[0]
    try:
        for epoch, (weights, loss) in zip(
            range(1, epochs + 1), _train_epochs(shards, first_pass)
        ):
            if loss is None or loss < best_loss - EARLY_STOPPING_MIN_DELTA:
                best_loss, best_epoch, best_weights = loss, epoch, weights
            if epoch - best_epoch == EARLY_STOPPING_PATIENCE:
                break
    finally:
        shards.rows.unpersist()
    return NetworkModel(
        prep, list(hidden), best_weights.tolist(), examples.label_scale, epoch
    )


@dataclass(frozen=True)
class _TrainingPass:
    """Per-task work for one pass: validate the previous pass's epochs and train the next ones.

    `state` holds the weights after each epoch of the previous pass, followed by Adam's first and
    second moment estimates.
    """

    shape: Sequence[int]
    learning_rate: float
    batch_rows: int
    epochs: int
    state: np.ndarray
    steps: int = 0

    def run(self, shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this shard's partial sums: counts, errors and the state weighted by row count."""
        val_batches, train_batches = [], []
        for batch in shard:
            val_batches.append(batch.filter(batch["validates"]))
            train_batches.append(batch.filter(pc.invert(batch["validates"])))
        errors = [self._error(weights, val_batches) for weights in self.state[:-2]]
        (state, steps), train_count = self._train(train_batches), sum(
            map(len, train_batches)
        )
        counts = [train_count, steps * train_count, sum(map(len, val_batches))]
        result = np.concatenate(
            [counts, errors, np.ravel(state).astype(float) * train_count]
        )
        yield pa.record_batch({"result": [result.tobytes()]})

    def _error(self, weights: np.ndarray, batches: list[pa.RecordBatch]) -> float:
        layers = _unflatten_weights(weights, self.shape)
        squared_error = 0.0
        for batch in batches:
            squared_error += float(
                np.square(
                    _predict_batch(layers, batch) - batch["goal"].to_numpy()
                ).sum()
            )
        return squared_error

    def _train(self, batches: list[pa.RecordBatch]) -> tuple[list[np.ndarray], int]:
        weights, momentum, variance = self.state[-3:].copy()
        grad = np.empty_like(weights)
        layers = _unflatten_weights(weights, self.shape)
        layer_grads = _unflatten_weights(grad, self.shape)
        steps = self.steps
        rng = np.random.default_rng([SEED, self.steps])
        epoch_weights = []
        for _ in range(self.epochs):
            for inputs, labels in self._mini_batches(batches, rng):
                _backpropagate(layer_grads, layers, inputs, labels)
                steps += 1
                # The epsilon terms keep a dead unit's moments from decaying into slow denormals.
                momentum += 0.1 * (grad - momentum + 1e-20)
                variance += 0.001 * (grad * grad - variance + 1e-30)
                scale = np.sqrt(variance / (1 - 0.999**steps)) + 1e-8
                update = momentum / (1 - 0.9**steps) / scale + WEIGHT_DECAY * weights
                weights -= self.learning_rate * update
            epoch_weights.append(weights.copy())
        return [*epoch_weights, momentum, variance], steps

    def _mini_batches(
        self, batches: list[pa.RecordBatch], rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            shuffled = batch.take(rng.permutation(len(batch)))
            for chunk in _split_batches(
                shuffled, max(DENSE_ROWS // self.batch_rows, 1) * self.batch_rows
            ):
                inputs = _to_dense(chunk, self.shape[0], np.float32)
                labels = chunk["goal"].to_numpy()
                yield from zip(
                    _split_batches(inputs, self.batch_rows),
                    _split_batches(labels, self.batch_rows),
                )


def _train_epochs(
    shards: ShardedExamples, work: _TrainingPass
) -> Iterator[tuple[np.ndarray, float | None]]:
    """Yield each epoch's averaged weights and validation loss (None without validation rows)."""
    for pass_index in itertools.count():
        previous_weights = work.state[:-2]
        counts, errors, weighted_state = np.split(
            _summed(shards, work), [3, 3 + len(previous_weights)]
        )
        train_count, weighted_steps, val_count = counts
        if pass_index:
            yield from zip(
                previous_weights,
                errors / val_count if val_count else itertools.repeat(None),
            )
        if train_count:
            averaged_state = (
                (weighted_state / train_count)
                .astype(np.float32)
                .reshape(work.epochs + 2, -1)
            )
            work = replace(
                work, state=averaged_state, steps=round(weighted_steps / train_count)
            )


def _summed(shards: ShardedExamples, work: _TrainingPass) -> np.ndarray:
    """Run a pass on every shard and sum the results using tree aggregation with bounded fan-in."""
    results_df, num_partitions = (
        shards.rows.mapInArrow(work.run, "result binary"),
        shards.tasks,
    )
    while num_partitions > MAX_RESULTS:
        num_partitions = math.ceil(num_partitions / MAX_RESULTS)
        results_df = results_df.repartition(num_partitions).mapInArrow(
            _sum_results, "result binary"
        )
    return sum(np.frombuffer(row.result) for row in results_df.collect())


def _sum_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    results = [
        np.frombuffer(result.as_py()) for batch in batches for result in batch["result"]
    ]
    if results:
        yield pa.record_batch({"result": [sum(results).tobytes()]})


def _initialize_state(layer_sizes: Sequence[int]) -> np.ndarray:
    """Return a three-row array of random weights and Adam's two zero-initialized moments."""
    rng = np.random.default_rng(SEED)
    weights = np.concatenate(
        [
            rng.uniform(-1, 1, (m + 1) * n) / math.sqrt(m)
            for m, n in itertools.pairwise(layer_sizes)
        ]
    )
    return np.stack([weights, 0 * weights, 0 * weights]).astype(np.float32)


def _unflatten_weights(
    weights: np.ndarray, layer_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return one matrix view of the flat weights per layer, with biases in the last row."""
    ends = np.cumsum([(m + 1) * n for m, n in itertools.pairwise(layer_sizes)])
    return [
        chunk.reshape(-1, n)
        for chunk, n in zip(np.split(weights, ends[:-1]), layer_sizes[1:])
    ]


def _forward_pass(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        output = activations[-1] @ layer[:-1]
        output += layer[-1]
        if layer is not layers[-1]:
            # `np.maximum` is about three times faster against an array than against a scalar.
            np.maximum(output, np.zeros_like(output), out=output)
        activations.append(output)
    return activations


def _predict_batch(layers: list[np.ndarray], batch: pa.RecordBatch) -> np.ndarray:
    num_features = len(layers[0]) - 1
    dtype = layers[0].dtype
    chunks = _split_batches(batch, DENSE_ROWS) or [batch]
    return np.concatenate(
        [
            _forward_pass(layers, _to_dense(chunk, num_features, dtype))[-1][:, 0]
            for chunk in chunks
        ]
    )


def _split_batches(rows: Sequence, size: int) -> list:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _backpropagate(
    layer_grads: list[np.ndarray],
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Write the mean squared error gradients into `layer_grads`, which is shaped like `layers`."""
    *layer_inputs, outputs = _forward_pass(layers, inputs)
    delta = (outputs - labels[:, None]) * (2 / len(labels))
    for grad, layer, activations in zip(
        reversed(layer_grads), reversed(layers), reversed(layer_inputs)
    ):
        np.matmul(activations.T, delta, out=grad[:-1])
        delta.sum(axis=0, out=grad[-1])
        if activations is not inputs:
            delta = np.dot(delta, layer[:-1].T)
            delta *= activations > 0


def _to_dense(batch: pa.RecordBatch, num_features: int, kind: type) -> np.ndarray:
    """Convert sparse vectors to dense. Unseen categories (index -1) map to a discarded column."""
    vectors = np.zeros((len(batch), num_features + 1), kind)
    for index, name in enumerate(NUMERICS):
        vectors[:, index] = batch[name].to_numpy()
    for name in CATEGORICALS:
        vectors[np.arange(len(batch)), batch[name].to_numpy()] = 1
    return vectors[:, :num_features]
