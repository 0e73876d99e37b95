"""Score document quality with a two-layer network over pooled random-indexing word vectors.

Word vectors are trained on the full corpus. The network is fitted on the pooled vectors of a
bounded sample of labelled documents. Part of that sample is held out for temperature scaling, so
that scores are calibrated probabilities.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from candlewick.llm.frames import map_column, map_texts, named
from candlewick.llm.labelled import sample_training_data
from candlewick.llm.random_indexing import POOLED_SIZE, pool, train_word_vectors

MAX_TRAINING_ROWS = 32_768
HIDDEN_UNITS = 48
CALIBRATION_STRIDE = 5

_TRAINING_STEPS = 2_000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001
_TEMPERATURES = np.geomspace(1 / 8, 8, 241)


class Network(NamedTuple):
    """A feed-forward network with one ReLU hidden layer and a linear output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.activations(inputs) @ self.output + self.output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with weight decay, in field order."""
        activations = self.activations(inputs)
        errors = (
            _sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output) * (activations > 0)
        return [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * self.hidden,
            hidden_errors.sum(axis=0),
            activations.T @ errors + _WEIGHT_DECAY * self.output,
            errors.sum(),
        ]


class QualityModel(NamedTuple):
    """Word ``vectors``, a ``network`` over pooled vectors, and its calibration ``temperature``."""

    vectors: np.ndarray
    network: Network
    temperature: float


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network with Adam on standardized inputs. With no rows, all logits are zero."""
    rng = np.random.default_rng(0)
    num_features = inputs.shape[1]
    hidden = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    network = Network(
        hidden, np.zeros(HIDDEN_UNITS), np.zeros(HIDDEN_UNITS), np.zeros(())
    )
    if not len(labels):
        return network

    mean = inputs.mean(axis=0)
    std = np.maximum(inputs.std(axis=0), 1e-3)
    standardized = (inputs - mean) / std
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(
            standardized[batch_indices], labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, moment, gradient in zip(network, moments, gradients):
            moment[0] += 0.1 * (gradient - moment[0])
            moment[1] += 0.001 * (gradient**2 - moment[1])
            weights -= step_size * moment[0] / (np.sqrt(moment[1]) + 1e-8)

    hidden = network.hidden / std[:, None]
    return network._replace(
        hidden=hidden, hidden_bias=network.hidden_bias - mean @ hidden
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for held-out logits, or 1 if there are no rows.

    Labels are Laplace-smoothed to avoid overconfidence on a small holdout set with no errors.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train word vectors on all ``docs`` and the classifier on up to ``max_rows`` labelled ones.

    ``labels`` is keyed by ``doc_id``, with 1 marking high-quality documents. Null and conflicting
    labels are dropped, and repeated ids are deduplicated. With no labelled documents, the model
    always scores 0.5. The result does not depend on row order or partitioning.
    """
    vectors = train_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def make_mapper() -> Callable[[bytes], tuple]:
        return lambda text: (pool(text, broadcast_vectors.value),)

    sample_df = sample_training_data(docs, labels, label, max_rows)
    pooled_df = map_column(
        sample_df, "text", named("text"), make_mapper, "pooled array<float>"
    )
    table = pooled_df.toArrow().sort_by("draw")
    inputs = (
        table["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE)
    )
    targets = table["label"].to_numpy()

    is_holdout = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    network = fit_network(inputs[~is_holdout].astype(np.float64), targets[~is_holdout])
    temperature = fit_temperature(
        network.logits(inputs[is_holdout]), targets[is_holdout]
    )
    return QualityModel(vectors, network, temperature)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``text`` with ``score``, the probability that the document is high quality.

    Null and empty texts are scored as the zero vector. Each input row produces one output row, and
    identical texts get identical scores.
    """
    vectors, network, temperature = model
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def predict_probability(text: bytes) -> tuple[float]:
        return (
            float(
                _sigmoid(
                    network.logits(pool(text, broadcast_vectors.value)) / temperature
                )
            ),
        )

    return map_texts(docs, lambda: predict_probability, "score double")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
