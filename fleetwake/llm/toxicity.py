"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a small latent vector. Each pair of terms in a text adds the dot product of their
vectors to its score. This lets the model learn interactions that a linear model cannot, such as an insult and
a mention of a group being harmless separately but toxic together.

Terms are words and their byte prefixes, which act as language-agnostic stems. They are hashed into a fixed-size
space where every bucket has a weight and a vector, because a term with no signal alone may matter in a pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from fleetwake.llm.hashing import Words, mix64, pack_bytes, pieces
from fleetwake.llm.steps import chunked_udf, settle
from fleetwake.llm.texts import text_key, sanitize_text
from fleetwake.operators.frames import union_all
from fleetwake.sources.scratch import release

THRESHOLD = 0.3
"""The minimum score at which a text is classified as toxic."""

_TERM_BITS = 18
_STEM_BYTES = (4, 5, 6, 7)
_LEVEL_BITS = 8
_FEATURE_LEVELS = 2**_LEVEL_BITS - 1
# A term's feature value is about 0.5 when it occurs once per this many words.
_WORDS_PER_MENTION = 400
_BATCH_ROWS = 256
# Regularization strength for latent vector norms, relative to linear weights.
_FACTOR_PENALTY = 4
# Adam's epsilon. Without it, a rare term's small gradient would produce updates as large as a frequent term's.
_SLOPE_FLOOR = 0.25 / _BATCH_ROWS
# Factor updates add up across a text's terms, so they are scaled down when the mean feature sum per text exceeds this.
_UNCROWDED_PRESENCE = 25


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all term occurrences as arrays of text indices and term hashes."""
    text_indices = words.owners()
    yield text_indices, (words.hashes() >> 64 - _TERM_BITS).view(np.int64)
    for length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= length)
        stems = pack_bytes(words.data, words.starts[word_indices], length)
        yield text_indices[word_indices], (mix64(stems) >> 64 - _TERM_BITS).view(
            np.int64
        )


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's terms packed as uint32, with the quantized feature value (1 to 255) in the low byte.

    The value is a saturating, length-normalized term frequency, so incidental words do not add up in long texts.
    """
    words = Words.normalized(texts)
    occurrences = np.concatenate(
        [text_idx << _TERM_BITS | term for text_idx, term in _extract_terms(words)]
    )
    text_term_keys, counts = np.unique(occurrences, return_counts=True)
    text_indices = text_term_keys >> _TERM_BITS
    half_saturation = 0.5 + np.diff(words.bounds)[text_indices] / _WORDS_PER_MENTION
    quantized = np.ceil(_FEATURE_LEVELS * counts / (counts + half_saturation)).astype(
        np.uint32
    )
    packed = (text_term_keys % 2**_TERM_BITS).astype(
        np.uint32
    ) << _LEVEL_BITS | quantized
    return np.split(packed, np.searchsorted(text_indices, np.arange(1, len(texts))))


@dataclass(frozen=True)
class SparseRows:
    """Sparse document-term matrix with row lengths ``sizes``, indices ``terms`` and values ``presence`` (up to 1)."""

    sizes: np.ndarray
    terms: np.ndarray
    presence: np.ndarray

    @classmethod
    def unpacked(cls, features: Sequence[np.ndarray]) -> SparseRows:
        """Build the matrix from the packed ``features`` of one or more texts."""
        packed = np.concatenate(features)
        presence = (packed & _FEATURE_LEVELS).astype(np.float32) / _FEATURE_LEVELS
        return cls(
            np.array([len(row) for row in features]),
            (packed >> _LEVEL_BITS).astype(np.intp),
            presence,
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each of ``vectors``, mapping per-term values to per-text weighted sums."""
        non_empty = np.flatnonzero(self.sizes)
        starts = (np.cumsum(self.sizes) - self.sizes)[non_empty]
        sums = np.zeros((len(vectors), len(self.sizes)), np.float32)
        for total, vector in zip(sums, vectors):
            total[non_empty] = np.add.reduceat(
                vector.take(self.terms) * self.presence, starts
            )
        return sums

    def transposed_times(self, vectors: np.ndarray, num_terms: int) -> np.ndarray:
        """Multiply the transpose by each of ``vectors``, mapping per-text values to per-term weighted sums."""
        sums = np.zeros((len(vectors), num_terms), np.float32)
        for total, vector in zip(sums, vectors):
            np.add.at(total, self.terms, np.repeat(vector, self.sizes) * self.presence)
        return sums

    def narrowed(self, term_mask: np.ndarray) -> tuple[SparseRows, np.ndarray]:
        """Return the matrix restricted to the terms in ``term_mask``, reindexed from 0, and their original indices."""
        selected = np.flatnonzero(term_mask)
        entries = np.flatnonzero(term_mask.take(self.terms))
        new_indices = np.empty(len(term_mask), np.intp)
        new_indices[selected] = np.arange(len(selected))
        sizes = np.diff(np.searchsorted(entries, np.cumsum(self.sizes)), prepend=0)
        return (
            SparseRows(
                sizes,
                new_indices.take(self.terms.take(entries)),
                self.presence.take(entries),
            ),
            selected,
        )

    def squared(self) -> SparseRows:
        """Return the element-wise square of the matrix."""
        return replace(self, presence=self.presence**2)


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a global ``bias``, plus one entry in ``weights`` and one column in ``factors`` per hashed term."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's score and its latent vector sum, used to compute pairwise interactions in linear time."""
        factor_sums = rows.times(self.factors)
        interactions = (
            sum(factor_sums**2)
            - rows.squared().times((self.factors**2).sum(axis=0, keepdims=True))[0]
        )
        logits = (
            self.bias + rows.times(self.weights[None])[0] + interactions / 2
        ).astype(np.float64)
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def _proximal_step(
    state: np.ndarray, grads: np.ndarray, learning_rate: float, penalty: float
) -> None:
    """Apply an Adam update in place, then soft-threshold each parameter column using ``penalty``.

    ``state`` holds the parameters and the moving averages of their gradients and squared gradients.
    """
    params, first_moment, second_moment = state
    first_moment += 0.1 * (grads - first_moment)
    second_moment += 0.01 * (grads**2 - second_moment)
    step_size = learning_rate / (
        np.sqrt(second_moment.sum(axis=0) / max(len(params), 1)) + _SLOPE_FLOOR
    )
    params -= step_size * first_moment
    params *= np.maximum(
        0, 1 - step_size * penalty / (np.linalg.norm(params, axis=0) + 1e-20)
    )


def _train_proximal_adam(
    features: Sequence[np.ndarray],
    targets: np.ndarray,
    sample_probs: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Minimize log loss with proximal Adam on mini-batches sampled according to ``sample_probs``.

    L1 regularization on weights and group lasso on latent vectors favour a few terms that generalize over many
    rare terms that memorize the training set. Most terms therefore stay at zero, and each step skips those whose
    gradient cannot exceed the penalty. Any term can become active at any step.
    """
    rng = np.random.default_rng(0)
    prior = (sample_probs @ targets * len(targets) + 0.1) / (len(targets) + 1)
    bias = np.zeros((3, 1, 1), np.float32)
    state = np.zeros((2**_TERM_BITS, 3, 1 + rank), np.float32)
    bias[0] = np.log(prior / (1 - prior))
    initial_factors = rng.normal(0, 0.02, (2**_TERM_BITS, rank)).astype(np.float32)
    is_active = np.zeros(len(state), dtype=bool)
    penalty = 0.004 / max(len(targets), 1) ** 0.5
    for step in range(1, steps + 1 if len(targets) else 0):
        batch, counts = np.unique(
            rng.choice(len(targets), _BATCH_ROWS, p=sample_probs), return_counts=True
        )
        batch_rows = SparseRows.unpacked([features[row] for row in batch])
        rows, terms = batch_rows.narrowed(is_active)
        scores, factor_sums = _build_model(bias, state[terms, 0]).forward(rows)
        errors = ((scores - targets[batch]) * counts / _BATCH_ROWS).astype(np.float32)[
            None
        ]

        max_grads = np.abs(errors) * np.maximum(
            1, np.linalg.norm(factor_sums, axis=0) / _FACTOR_PENALTY
        )
        rows, terms = batch_rows.narrowed(
            is_active
            | (batch_rows.transposed_times(max_grads, len(state))[0] > penalty)
        )
        active_state = state.take(terms, axis=0).transpose(1, 2, 0).copy()
        weights = active_state[:, :1]
        factors = active_state[:, 1:]
        self_interaction = (
            rows.squared().transposed_times(errors, len(terms)) * factors[0]
        )
        factor_grads = (
            rows.transposed_times(errors * factor_sums, len(terms)) - self_interaction
        )
        learning_rate = 0.1 * min(step / 50, 1 - step / steps)
        _proximal_step(bias, errors.sum(), learning_rate, 0)
        _proximal_step(
            weights, rows.transposed_times(errors, len(terms)), learning_rate, penalty
        )
        damping = max(1, batch_rows.presence.sum() / len(batch) / _UNCROWDED_PRESENCE)
        _proximal_step(
            factors, factor_grads, learning_rate / damping, _FACTOR_PENALTY * penalty
        )
        if step < steps / 2:
            # Reinitialize zeroed vectors: two zero vectors give each other no gradient to learn their interaction.
            zeroed = np.flatnonzero(~factors[0].any(axis=0) & (weights[0, 0] != 0))
            factors[0][:, zeroed] = initial_factors[terms[zeroed]].T
        state[terms], is_active[terms] = active_state.transpose(2, 0, 1), active_state[
            0
        ].any(axis=0)
    return _build_model(bias, state[:, 0])


def _build_model(bias: np.ndarray, params: np.ndarray) -> FactorizationMachine:
    return FactorizationMachine(bias[0, 0], params[:, 0].copy(), params[:, 1:].T.copy())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` ids from each class by hash and return their distinct (``text``, ``toxic``) rows."""
    samples = [
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    ]
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(union_all(samples)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.select("text", "toxic").distinct()


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in _extract_features(texts)], pa.binary())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rank: int = 8,
    steps: int = 1500,
) -> FactorizationMachine:
    """Train a toxicity model on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Uses a stratified sample of at most ``max_examples`` documents, half per class, reweighted to the true class
    distribution. Spark reduces each full text to four bytes per distinct term, and only these features are collected
    to the driver. Rows with a null id or label are ignored, and an id with conflicting labels is treated as toxic.
    With no examples, every score is 0.1. Training is deterministic regardless of input partitioning.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = settle(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    examples = settle(_sample_training_examples(docs, labels, max_examples // 2))
    totals, sample_sizes = (
        dict(df.groupBy("toxic").count().collect()) for df in (labels, examples)
    )
    features_col = chunked_udf(_extract_packed_features, "binary")("text").alias(
        "features"
    )
    featurized = settle(examples.select(text_key().alias("key"), "toxic", features_col))
    sample = sorted(featurized.toLocalIterator(), key=lambda row: (row.key, row.toxic))
    release(labels, examples, featurized)
    features = [np.frombuffer(row.features, np.uint32) for row in sample]
    targets = np.array([row.toxic for row in sample])
    sample_probs = np.array(
        [totals[label] / sample_sizes[label] for label in targets]
    ) / max(sum(totals.values()), 1)
    return _train_proximal_adam(features, targets, sample_probs, rank, steps)


def toxicity_score(model: FactorizationMachine) -> Column:
    """Return the probability (0 to 1) that the full ``text`` is toxic. Null or empty text uses only the bias."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.forward(SparseRows.unpacked(_extract_features(texts[chunk])))[0]
            for chunk in pieces(texts)
        ]
        return pa.array(np.concatenate(scores).round(12))

    return score(sanitize_text())


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows whose :func:`toxicity_score` is below ``threshold``."""
    return docs.filter(toxicity_score(model) < threshold)
