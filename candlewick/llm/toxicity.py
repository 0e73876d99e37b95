"""Toxicity scoring with logistic regression trained by FTRL-proximal.

Features are hashed unigrams, bigrams, and skip-grams that skip one or two words. Each feature has
its own learning rate and an L1 penalty that grows with its gradient noise, which keeps nearly all
weights at exactly zero. The resulting model is sparse and cheap to broadcast.

Several learners run FTRL in parallel, each on its own sample of the training rows and in its own
order. Spark averages their accumulators per feature, which removes weights that come only from a
single learner's noise.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sqrt, xxhash64
from xxhash import xxh3_64_intdigest

from candlewick.llm.frames import map_texts, slice_batches, values
from candlewick.llm.labelled import sample_training_data
from candlewick.workspace import materialize

MAX_TRAINING_ROWS = 32_768
NUM_LEARNERS = 4
ROWS_PER_LEARNER = 8_192
FEATURE_BITS = 22

_INTERCEPT_INDEX = 1 << FEATURE_BITS
_TYPICAL_FEATURE_COUNT = 1_300
_NEGLIGIBLE_GRADIENT = 0.1
_PAIR_DISTANCES = (1, 2, 3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
)


class FtrlConfig(NamedTuple):
    """Hyperparameters for FTRL-proximal.

    A feature whose squared gradients sum to n has learning rate ``alpha / (beta + sqrt(n))`` and
    L1 penalty ``l1 + l1_growth * sqrt(n)``.
    """

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 1.0
    l1_growth: float = 1.0
    l2: float = 0.0
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from accumulators. The last entry is the intercept, exempt from L1."""
        sqrt_n = np.sqrt(n)
        shrunk_z = np.maximum(np.abs(z) - self.l1 - self.l1_growth * sqrt_n, 0)
        shrunk_z[-1] = abs(z[-1])
        return -np.sign(z) * shrunk_z / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def learn(
        self, examples: list[tuple[np.ndarray, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on (features, label) pairs for all epochs and return the accumulators z and n."""
        z, n = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for feature_ids, label in map(
                examples.__getitem__, rng.permutation(len(examples))
            ):
                active = np.append(feature_ids, _INTERCEPT_INDEX)
                inputs = np.full(len(active), _feature_value(feature_ids), np.float32)
                inputs[-1] = 1
                old_z, old_n = z[active], n[active]
                weights = self.weights(old_z, old_n)
                gradient = (_sigmoid(weights @ inputs) - label) * inputs
                n[active] = new_n = old_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha
                z[active] = old_z + gradient - sigma * weights
        return z, n


class ToxicityModel(NamedTuple):
    """A sparse model: sorted ``features`` with non-zero ``weights``, plus the ``intercept``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature ids of a text, ignoring case and ASCII punctuation."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    pair_hashes = [
        ((hashes[:-gap] + gap) * _HASH_MULTIPLIER ^ hashes[gap:]) * _HASH_MULTIPLIER
        for gap in _PAIR_DISTANCES
    ]
    feature_ids = np.sort(
        (np.concatenate([hashes, *pair_hashes]) >> 64 - FEATURE_BITS).astype(np.int32)
    )
    return feature_ids[np.diff(feature_ids, prepend=-1) > 0]


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    settings: FtrlConfig = FtrlConfig(),
    max_rows: int = MAX_TRAINING_ROWS,
    learners: int = NUM_LEARNERS,
    rows_per_learner: int = ROWS_PER_LEARNER,
) -> ToxicityModel:
    """Train on the full text of up to ``max_rows`` documents, joined to ``labels`` on ``doc_id``.

    Null and conflicting labels are dropped, and duplicate ids count once. With no labelled
    documents the model always scores 0.5. The result is independent of row order and partitioning.
    """
    sample_df = materialize(
        sample_training_data(docs, labels, label, max_rows), "toxicity-sample"
    )
    partitioned_df = (
        sample_df.withColumn("learner", explode(lit(list(range(learners)))))
        .withColumn("draw", xxhash64("learner", "draw"))
        .filter(pmod("draw", lit(max(sample_df.count(), 1))) < rows_per_learner)
        .repartitionById(learners, "learner")
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples_by_hash = {}
        for batch in slice_batches(batches):
            examples = zip(
                map(features, values(batch, "text")), batch["label"].to_pylist()
            )
            examples_by_hash.update(zip(batch["draw"].to_pylist(), examples))
        z, n = settings.learn(
            [examples_by_hash[key] for key in sorted(examples_by_hash)]
        )
        # Most features occur only in texts that were never misclassified, so they stay near zero.
        active = np.flatnonzero(n > _NEGLIGIBLE_GRADIENT**2)
        yield pa.record_batch(
            {"feature": active.astype(np.int32), "z": z[active], "n": n[active]}
        )

    means = [(F.sum(name) / learners).alias(name) for name in ("z", "n")]
    has_weight = F.abs("z") > settings.l1 + settings.l1_growth * sqrt("n")
    state = (
        partitioned_df.mapInArrow(train_partition, "feature int, z float, n float")
        .groupBy("feature")
        .agg(*means)
        .filter(has_weight | (col("feature") == _INTERCEPT_INDEX))
        .toArrow()
        .sort_by("feature")
    )
    if not state.num_rows:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), 0.0)
    weights = settings.weights(state["z"].to_numpy(), state["n"].to_numpy())
    return ToxicityModel(
        state["feature"].to_numpy()[:-1], weights[:-1], float(weights[-1])
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with ``score``, the probability that the text is toxic.

    Null and empty texts are scored from the intercept alone. Each input row produces one output
    row, and identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def create_scorer() -> Callable[[bytes], tuple]:
        model_features, weights, intercept = broadcast_model.value
        dense_weights = np.zeros(_INTERCEPT_INDEX, np.float32)
        dense_weights[model_features] = weights

        def predict_probability(text: bytes) -> tuple[float]:
            feature_ids = features(text)
            return (
                _sigmoid(
                    intercept
                    + float(dense_weights[feature_ids].sum())
                    * _feature_value(feature_ids)
                ),
            )

        return predict_probability

    return map_texts(docs, create_scorer, "score double")


def _feature_value(feature_ids: np.ndarray) -> float:
    """Normalise for length so long texts discount isolated words but not whole toxic passages."""
    return (_TYPICAL_FEATURE_COUNT / max(len(feature_ids), 1)) ** 0.25


def _sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(min(-logit, 700)))
