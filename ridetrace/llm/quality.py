"""Quality classifier built from pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import select_keyed_texts
from ridetrace.llm.random_indexing import WordVectors, learn_word_vectors
from ridetrace.llm.tasks import apply_batched_udf, matrix_to_list_array
from ridetrace.llm.training import Adam, Shapes, named_views, init_weights

_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    spread: np.ndarray
    shapes: Shapes
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss with respect to the weights."""
        inputs, hidden, logits = self._forward(features)
        grad_logits = (_sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(
            grad_logits, named_views(self.weights, self.shapes)["output"]
        )
        grad_hidden *= hidden > 0
        gradients = {
            "hidden": inputs.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(),
        }
        return np.concatenate([gradients[name].ravel() for name in self.shapes])

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        layers = named_views(self.weights, self.shapes)
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ layers["hidden"] + layers["hidden_bias"], 0)
        return inputs, hidden, hidden @ layers["output"] + layers["output_bias"]


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
) -> Network:
    """Train on 80% of the rows and calibrate on the rest. With no rows, every prediction is 0.5."""
    num_features = features.shape[1]
    shapes = {
        "hidden": (num_features, hidden),
        "hidden_bias": (hidden,),
        "output": (hidden,),
        "output_bias": (1,),
    }
    weights = init_weights(shapes, {"hidden": num_features**-0.5}, seed)
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), shapes, weights)
    network = Network(
        features.mean(axis=0), features.std(axis=0) + 1e-3, shapes, weights
    )
    calibration_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    train_indices = np.flatnonzero(~calibration_mask)
    rng = np.random.default_rng(seed)
    optimiser = Adam(weights)
    for step in range(_TRAINING_STEPS):
        batch = rng.choice(train_indices, _BATCH_SIZE)
        gradient = (
            network.gradient(features[batch], labels[batch]) + _WEIGHT_DECAY * weights
        )
        optimiser.step(gradient, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    logits = network.logits(features[calibration_mask])
    return replace(
        network, temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises the cross-entropy of the scaled ``logits``.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on separable data.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityModel:
    """Trained word vectors and classifier. The model size is independent of the corpus size."""

    vectors: WordVectors
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the document's quality label is 1.

        The score depends only on the full text, so identical texts get identical scores. Null and
        empty texts are scored as a zero vector.
        """
        return docs.withColumn("score", self._score())

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return docs.filter(self._score() >= min_score)

    def _score(self) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(self.vectors.pool(texts)).round(12)
            )

        return apply_batched_udf(score_texts, "double", "text")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    hidden: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the network on the labelled ones.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Rows with a null or any other value are
    ignored, and conflicting labels for an id resolve to the minimum. The network is fitted on at
    most ``max_examples`` documents, sampled by hash; duplicate rows count as one example. If there
    are no examples, every score is 0.5.
    """
    vectors = learn_word_vectors(docs)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sampled_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = sampled_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)

    def pool_texts(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(vectors.pool(texts).astype(np.float32))

    examples = select_keyed_texts(docs).join(
        F.broadcast(sampled_labels), F.expr("doc.id = doc_id")
    )
    features = apply_batched_udf(pool_texts, "array<float>", "text").alias("features")
    examples = examples.select(
        F.xxhash64(F.lit(seed), "doc").alias("luck"), "quality", features
    )
    sample = (
        examples.dropDuplicates(["luck"]).orderBy("luck").limit(max_examples).toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.features)
    )
    return QualityModel(
        vectors, fit_network(feature_matrix, sample["quality"].to_numpy(), hidden, seed)
    )
