"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression over words and word stems. If toxic examples mention a group more
often than clean ones, such a model learns that the identity term itself is toxic. Counterfactual
logit pairing (Garg et al., 2019) mitigates this bias: identity terms in labelled sentences are
swapped, and any change in a sentence's logit is penalised in the loss.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import interim_tables, stored
from ridetrace.llm.identities import (
    IDENTITY_GROUPS,
    IdentityTermSwapper,
    split_normalised_words,
)
from ridetrace.llm.tasks import (
    Columns,
    apply_batched_udf,
    to_list_array,
    map_partitions,
    map_slices,
    iter_slices,
)
from ridetrace.llm.training import Adam
from ridetrace.llm.words import TokenizedTexts, span_hashes

_STEM_BYTES = (5, 7)
_FEATURES_TYPE = "struct<terms: array<int>, shares: array<float>>"

# Term frequencies are counts per this many words, smoothed by adding it to the text length.
_PASSAGE_WORDS = 40

# Number of standard errors subtracted from a term's log odds to get its evidence score.
_UNCERTAINTY_PENALTY = 2.0

# Weights are summed in fixed point at this scale, so that rounding error cannot make a score depend
# on the preceding texts in its batch.
_WEIGHT_FIXED_POINT_SCALE = 2.0**30

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2
_PRIOR_VARIANCE = 16.0


@dataclass(frozen=True)
class TrainingConfig:
    """Counterfactual penalty weight, identity groups to swap, and training size limits.

    The model is fitted on at most ``max_examples`` distinct labelled texts and ``max_pairs``
    sentence pairs from them, both sampled by hash. The vocabulary holds the identity terms plus
    ``max_terms`` others. A text is scored by its most toxic window of ``stretch_words`` words.
    """

    counterfactual_weight: float = 1.0
    identity_groups: Sequence[str] = IDENTITY_GROUPS
    max_examples: int = 40_000
    max_pairs: int = 50_000
    max_terms: int = 4096
    stretch_words: int = 500
    seed: int = 0


class SparseFeatures:
    """A sparse document-term matrix of length-normalised term frequencies."""

    def __init__(self, rows: pa.StructArray):
        term_ids, frequencies = rows.flatten()
        self.size = len(rows)
        self.owners = np.repeat(
            np.arange(len(rows)), pc.list_value_length(term_ids).to_numpy()
        )
        self.terms = term_ids.flatten().to_numpy()
        self.shares = frequencies.flatten().to_numpy()

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of frequencies per text, given one weight per stored entry."""
        return np.bincount(self.owners, self.shares * weights, self.size)

    def by_term(self, weights: np.ndarray, num_terms: int) -> np.ndarray:
        """Return the weighted sum of frequencies per term, given one weight per text."""
        return np.bincount(self.terms, self.shares * weights[self.owners], num_terms)


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary term hashes and their document frequencies in toxic and clean examples."""

    hashes: np.ndarray
    in_toxic: np.ndarray
    in_clean: np.ndarray
    toxic_share: float

    def mentions(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and term id of each occurrence of a vocabulary term."""
        positions, hashes = _extract_terms(words)
        term_ids = pd.Index(self.hashes).get_indexer(hashes)
        return positions[term_ids >= 0], term_ids[term_ids >= 0]

    def features(self, texts: pa.Array) -> pa.StructArray:
        """Return the term ids and length-normalised term frequencies of each text."""
        words = split_normalised_words(texts)
        positions, term_ids = self.mentions(words)
        vocab_size = max(len(self.hashes), 1)
        flat_indices, counts = np.unique(
            words.owners()[positions] * vocab_size + term_ids, return_counts=True
        )
        text_indices, term_ids = np.divmod(flat_indices, vocab_size)
        frequencies = counts * _length_normalisation_factor(words.counts[text_indices])
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        arrays = [
            to_list_array(offsets, term_ids.astype(np.int32)),
            to_list_array(offsets, frequencies.astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(arrays, ["terms", "shares"])

    def evidence(
        self,
        term_ids: np.ndarray | slice = slice(None),
        held_out_toxic=0,
        held_out_clean=0,
    ) -> np.ndarray:
        """Return a non-negative lower bound on each term's log odds, excluding held-out counts."""
        toxic_counts = self.in_toxic[term_ids] - held_out_toxic + self.toxic_share
        clean_counts = self.in_clean[term_ids] - held_out_clean + 1 - self.toxic_share
        log_odds = np.log(
            toxic_counts / clean_counts * (1 - self.toxic_share) / self.toxic_share
        )
        return np.maximum(
            log_odds
            - _UNCERTAINTY_PENALTY * np.sqrt(1 / toxic_counts + 1 / clean_counts),
            0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights and a bias. The model size is bounded regardless of corpus size."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    stretch_words: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each of ``texts`` is toxic."""
        words = split_normalised_words(texts)
        positions, term_ids = self.lexicon.mentions(words)
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        weights = np.rint(self.weights[term_ids[order]] * _WEIGHT_FIXED_POINT_SCALE)
        # Weights are non-negative, so only windows that start at a matched term need checking.
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        window_ends = np.minimum(
            positions + self.stretch_words, words.bounds[text_indices + 1]
        )
        prefix_sums = np.append(0, np.cumsum(weights.astype(np.int64)))
        max_sums = np.zeros(len(texts))
        np.maximum.at(
            max_sums,
            text_indices,
            prefix_sums[np.searchsorted(positions, window_ends)] - prefix_sums[:-1],
        )
        window_sizes = np.minimum(words.counts, self.stretch_words)
        return _sigmoid(
            max_sums
            / _WEIGHT_FIXED_POINT_SCALE
            * _length_normalisation_factor(window_sizes)
            + self.bias
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the toxicity probability computed from the full text only.

        A text is scored by the window with the highest density of toxic terms, so no amount of
        clean text can mask a toxic passage. Null and empty texts score the same as any text without
        vocabulary terms, and identical texts get identical scores. Does not shuffle.
        """
        return docs.withColumn("score", self._score())

    def harmless(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(self._score() < threshold)

    def _score(self) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts).round(12))

        return apply_batched_udf(score_texts, "double", F.col("text").cast("binary"))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``docs`` that have a ``toxic`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Null or invalid labels and documents without an id are ignored. Duplicate texts count as one
    example, which is toxic if any of their labels is. Other columns are not read, and the result is
    independent of input order and partitioning. With no examples, every score is 0.5.
    """
    swapper = IdentityTermSwapper(config.identity_groups)
    with interim_tables():
        examples = stored(_sample_examples(docs, labels, config), "examples")
        lexicon = _learn_lexicon(examples, swapper.terms, config.max_terms)
        features = apply_batched_udf(lexicon.features, _FEATURES_TYPE, "text").alias(
            "features"
        )
        labelled = examples.select("luck", "toxic", features).toArrow().sort_by("luck")

        pair_schema = f"said {_FEATURES_TYPE}, swapped {_FEATURES_TYPE}"
        pairs = map_slices(
            examples.select("text"),
            partial(_extract_counterfactual_features, lexicon, swapper),
            pair_schema,
        )
        sample_key = F.xxhash64(F.lit(config.seed), "said", "swapped")
        pairs = pairs.orderBy(sample_key).limit(config.max_pairs).toArrow()
    matrices = (
        SparseFeatures(column.combine_chunks())
        for column in (labelled["features"], *pairs.columns)
    )
    return fit(lexicon, labelled["toxic"].to_numpy(), *matrices, config)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct labelled texts by hash, so that unsampled texts are never shuffled."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("text"))
    texts = texts.withColumn("luck", F.xxhash64(F.lit(config.seed), "text"))
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).where(
        "toxic IN (0, 1)"
    )
    sampled = (
        texts.join(valid_labels, "doc_id")
        .groupBy("luck")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = F.broadcast(sampled.orderBy("luck").limit(config.max_examples))
    return texts.drop("doc_id").join(sampled, "luck").dropDuplicates(["luck"])


def _learn_lexicon(
    examples: DataFrame, identity_terms: pa.Array, max_terms: int
) -> Lexicon:
    """Build a lexicon of the identity terms and the terms most associated with toxic examples."""
    num_toxic, num_examples = examples.selectExpr(
        "count_if(toxic = 1)", "count(*)"
    ).first()
    toxic_rate = (num_toxic + 1) / (num_examples + 2)
    counts = map_partitions(
        examples, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(label).alias(label) for label in ("toxic", "clean"))
    )
    identity_hashes = np.unique(
        split_normalised_words(identity_terms).hashes().view(np.int64)
    )
    # Discount one clean example, to match the leave-one-out evidence used during fitting.
    toxic_count = F.col("toxic") + toxic_rate
    clean_count = F.greatest("clean", F.lit(1)) - toxic_rate
    term_score = F.log(toxic_count / clean_count) - _UNCERTAINTY_PENALTY * F.sqrt(
        1 / toxic_count + 1 / clean_count
    )
    is_identity = F.col("term").isin(identity_hashes.tolist())
    ranked = counts.where(is_identity | (F.col("toxic") > 0)).orderBy(
        ~is_identity, -term_score, "term"
    )
    vocab = (
        ranked.limit(max_terms + len(identity_hashes))
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    vocab = vocab.reindex(np.union1d(vocab.index, identity_hashes), fill_value=0)
    return Lexicon(
        vocab.index.to_numpy(),
        vocab.toxic.to_numpy(),
        vocab.clean.to_numpy(),
        toxic_rate,
    )


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and hash of each word and of its fixed-length prefix stems."""
    parts = [(np.arange(len(words)), words.hashes())]
    for stem_size in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= stem_size)
        stem_hashes = span_hashes(
            words.data, words.starts[long_words], np.full(len(long_words), stem_size)
        )
        parts.append((long_words, ~stem_hashes))
    positions, hashes = map(np.concatenate, zip(*parts))
    return positions, hashes.view(np.int64)


def _length_normalisation_factor(word_counts: np.ndarray) -> np.ndarray:
    return _PASSAGE_WORDS / (word_counts + _PASSAGE_WORDS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        parts = []
        for labels, texts in iter_slices(batch["toxic"], batch["text"]):
            words = split_normalised_words(texts)
            positions, hashes = _extract_terms(words)
            text_indices = words.owners()[positions]
            is_first = ~pd.Index(hashes + text_indices).duplicated()
            parts.append((hashes[is_first], labels.to_numpy()[text_indices[is_first]]))
        hashes, labels = map(np.concatenate, zip(*parts))
        term_ids, terms = pd.factorize(hashes)
        yield terms, *(
            np.bincount(term_ids[labels == label], None, len(terms)) for label in (1, 0)
        )


def _extract_counterfactual_features(
    lexicon: Lexicon, swaps: IdentityTermSwapper, texts: pa.Array
) -> Columns:
    return [lexicon.features(sentences) for sentences in swaps.sentence_pairs(texts)]


def fit(
    lexicon: Lexicon,
    labels: np.ndarray,
    examples: SparseFeatures,
    original: SparseFeatures,
    swapped: SparseFeatures,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the mean cross entropy plus the mean squared logit gap of the sentence pairs.

    A term's weight is its evidence times a shared scale, plus a per-term offset. Each example is
    scored with leave-one-out evidence, so its label does not leak through its rare words. Weights
    are non-negative: clean words cannot offset toxic ones, and out-of-vocabulary text scores lowest.
    """
    num_terms = len(lexicon.hashes)
    evidence = lexicon.evidence()
    entry_labels = labels[examples.owners]
    held_out_evidence = examples.weighed(
        lexicon.evidence(examples.terms, entry_labels, 1 - entry_labels)
    )
    parameters = np.zeros(num_terms + 2)
    offsets = parameters[2:]
    optimiser = Adam(parameters)
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        bias, scale = parameters[:2]
        logits = (
            bias + scale * held_out_evidence + examples.weighed(offsets[examples.terms])
        )
        errors = (_sigmoid(logits) - labels) / len(labels)
        weights = scale * evidence + offsets
        logit_gaps = original.weighed(weights[original.terms]) - swapped.weighed(
            weights[swapped.terms]
        )
        gap_gradient = (
            2 * config.counterfactual_weight * logit_gaps / max(original.size, 1)
        )
        penalty_gradient = original.by_term(gap_gradient, num_terms) - swapped.by_term(
            gap_gradient, num_terms
        )
        gradient = np.concatenate(
            [
                [
                    errors.sum(),
                    errors @ held_out_evidence + penalty_gradient @ evidence,
                ],
                examples.by_term(errors, num_terms) + penalty_gradient,
            ]
        )
        prior_gradient = parameters / (_PRIOR_VARIANCE * len(labels))
        optimiser.step(
            gradient + prior_gradient, _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        )
        np.maximum(offsets, -parameters[1] * evidence, out=offsets)
    weights = parameters[1] * evidence + offsets
    return ToxicityModel(lexicon, weights, float(parameters[0]), config.stretch_words)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
