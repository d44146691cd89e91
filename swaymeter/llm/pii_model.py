"""Train a PII span classifier from labeler votes, without labelled data (data programming; Ratner et al., 2016).

Expectation-maximisation estimates each labeler's reliability per PII kind from labeler agreement across all
candidates. The weighted votes become soft labels for a logistic regression, which also uses the words in and
around a span as features, so it can generalise beyond the labelers' coverage.
"""

import json
from bisect import bisect
from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    transform,
    xxhash64,
    zip_with,
)

from swaymeter.learning.scoring import sigmoid, softplus
from swaymeter.llm.pii_labelers import PII_KINDS, LABELERS

# Prior labeler reliability, the prior's weight as a pseudo-count of votes, and the clipping range for estimates.
BELIEVED_RELIABILITY = 0.9
BELIEF_VOTES = 10
RELIABILITY_RANGE = (0.5, 0.95)
# Few candidates are PII. With this prior, no single vote can raise the posterior above 0.5.
PII_PRIOR = 0.03
HASH_BUCKETS = 1 << 12
N_HASHED_FEATURES = 5
MAX_STEPS = 20_000
# The classifier has one weight per vote value, plus one for a masked vote.
_HIDDEN, _VOTE_VALUES = 2, 4
_WEIGHT_TABLE_SIZES = [
    len(PII_KINDS),
    *[len(PII_KINDS) * _VOTE_VALUES] * len(LABELERS),
    *[HASH_BUCKETS] * N_HASHED_FEATURES,
]


def traits(kind_no: Column, span: Column) -> Column:
    """Return hashed features for a span's shape, its first and last word, and the word on either side."""
    shape = span.value
    for char_class, placeholder in (
        (r"\p{Lu}++", "A"),
        (r"\p{Ll}++", "a"),
        ("[0-9]++", "9"),
    ):
        shape = regexp_replace(shape, char_class, placeholder)
    first_word = r"(?U)\w++"
    last_word = r"(?U)(?<!\w)\w++(?=\W*+\z)"
    extractions = (
        (span.value, first_word),
        (span.value, last_word),
        (span.before, last_word),
        (span.after, first_word),
    )
    words = [lower(regexp_extract(text, pattern, 0)) for text, pattern in extractions]
    return array(
        *(
            pmod(F.hash(kind_no, feature), lit(HASH_BUCKETS))
            for feature in (shape, *words)
        )
    )


def estimate_reliabilities(
    pattern_counts: Mapping[tuple[int, tuple[int, ...]], int],
) -> np.ndarray:
    """Estimate each labeler's accuracy per PII kind from candidate counts keyed by kind and vote pattern."""
    reliabilities = np.full((len(PII_KINDS), len(LABELERS)), BELIEVED_RELIABILITY)
    if not pattern_counts:
        return reliabilities
    kinds, votes, counts = map(
        np.array,
        zip(*((*pattern, count) for pattern, count in sorted(pattern_counts.items()))),
    )
    counts_by_kind = (kinds == np.arange(len(PII_KINDS))[:, None]) * counts
    for _ in range(MAX_STEPS):
        pii_probs = sigmoid(_vote_log_odds(reliabilities, kinds, votes))[:, None]
        n_correct = counts_by_kind @ np.where(
            votes > 0, pii_probs, (votes < 0) * (1 - pii_probs)
        )
        updated = (n_correct + BELIEF_VOTES * BELIEVED_RELIABILITY) / (
            counts_by_kind @ np.abs(votes) + BELIEF_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1 / MAX_STEPS:
            return reliabilities
    raise ArithmeticError(
        f"the labelers' reliabilities had not settled after {MAX_STEPS} steps"
    )


def _vote_log_odds(
    reliabilities: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    return (np.log(reliabilities / (1 - reliabilities))[kinds] * votes).sum(axis=1)


@dataclass(frozen=True, eq=False)
class SpanClassifier:
    """PII classifier with ``reliabilities`` by kind and labeler, and ``weights`` for kind, votes and hashed features."""

    reliabilities: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls, candidates: DataFrame, max_examples: int, l2_penalty: float = 0.1
    ) -> "SpanClassifier":
        """Fit the classifier to rows with ``kind_no``, ``start``, ``votes`` and ``traits``.

        Reliabilities are estimated from all rows, aggregated into a bounded number of vote patterns. The classifier
        is trained on at most ``max_examples`` distinct rows, sampled by hash with a quota per pattern.
        """
        counts_df = candidates.groupBy("kind_no", "votes").count()
        pattern_counts = {
            (kind_no, tuple(votes)): count
            for kind_no, votes, count in counts_df.collect()
        }
        reliabilities = estimate_reliabilities(pattern_counts)
        sizes = np.array(list(pattern_counts.values()))
        quota = bisect(
            range(max_examples),
            max_examples,
            key=lambda cap: np.minimum(sizes, cap).sum(),
        )
        sample_key = (
            pmod(xxhash64("kind_no", "start", "traits"), lit(1 << 52))
            / (1 << 52)
            * col("count")
        )
        # Safe to broadcast: there are at most len(PII_KINDS) * 3 ** len(LABELERS) patterns.
        sampled = candidates.join(
            broadcast(counts_df), ["kind_no", "votes"]
        ).withColumn("lot", sample_key)
        sampled = (
            sampled.where(col("lot") < quota)
            .select("lot", "kind_no", "votes", "traits")
            .distinct()
        )
        examples = sampled.orderBy(*sampled.columns).drop("lot").take(max_examples)
        weights = _label_model_weights(reliabilities)
        if examples:
            kinds, votes, buckets = map(np.array, zip(*examples))
            labels = sigmoid(
                log(PII_PRIOR / (1 - PII_PRIOR))
                + _vote_log_odds(reliabilities, kinds, votes)
            )
            # Duplicate each example with its votes masked. Otherwise the votes leave no signal for the hashed features.
            unmasked, masked = (
                np.column_stack(
                    [kinds, kinds[:, None] * _VOTE_VALUES + input_votes + 1, buckets]
                )
                for input_votes in (votes, np.full_like(votes, _HIDDEN))
            )
            weights = _fit_logistic_regression(
                np.vstack([unmasked, masked]).T, np.tile(labels, 2), weights, l2_penalty
            )
        return cls(reliabilities, weights)

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        weights_json = json.dumps([table.round(6).tolist() for table in self.weights])
        tables = from_json(lit(weights_json), "array<array<double>>")
        vote_indices = transform(
            candidate.votes, lambda vote: candidate.kind_no * _VOTE_VALUES + vote + 1
        )
        feature_indices = concat(
            array(candidate.kind_no), vote_indices, candidate.traits
        )
        weights = zip_with(tables, feature_indices, lambda table, index: table[index])
        return 1 / (
            1 + exp(-aggregate(weights, lit(0.0), lambda total, weight: total + weight))
        )


def _label_model_weights(reliabilities: np.ndarray) -> list[np.ndarray]:
    """Return classifier weights that reproduce the label model's weighted vote."""
    vote_weights = [
        np.outer(np.log(accuracy / (1 - accuracy)), [-1, 0, 1, 0]).ravel()
        for accuracy in reliabilities.T
    ]
    return [
        np.full(len(PII_KINDS), log(PII_PRIOR / (1 - PII_PRIOR))),
        *vote_weights,
        *np.zeros((N_HASHED_FEATURES, HASH_BUCKETS)),
    ]


def _fit_logistic_regression(
    feature_indices: np.ndarray,
    labels: np.ndarray,
    init_weights: list[np.ndarray],
    l2_penalty: float,
) -> list[np.ndarray]:
    """Fit a logistic regression, L2-regularised towards ``init_weights``, by Newton steps on one table at a time.

    Each example activates exactly one weight per table, so the Hessian within a table is diagonal.
    """
    deltas = [np.zeros(size) for size in _WEIGHT_TABLE_SIZES]
    previous_loss = np.inf
    logits = sum(
        table[indices]
        for table, indices in zip(init_weights, feature_indices, strict=True)
    )
    for _ in range(MAX_STEPS):
        for delta, indices in zip(deltas, feature_indices):
            probs = sigmoid(logits)
            gradient = (
                np.bincount(indices, labels - probs, len(delta)) - l2_penalty * delta
            )
            step = np.clip(
                gradient
                / (np.bincount(indices, probs * (1 - probs), len(delta)) + l2_penalty),
                -1,
                1,
            )
            delta += step
            logits += step[indices]
        loss = (softplus(logits) - labels * logits).sum() + l2_penalty / 2 * sum(
            delta @ delta for delta in deltas
        )
        if abs(previous_loss - loss) < 1e-4 * loss:
            return [table + delta for table, delta in zip(init_weights, deltas)]
        previous_loss = loss
    raise ArithmeticError(
        f"the span classifier had not converged after {MAX_STEPS} sweeps"
    )
