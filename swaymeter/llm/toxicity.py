"""A toxicity classifier trained to be invariant to identity terms.

The model is a logistic regression over all terms in a text, using feature hashing and counterfactual logit
pairing (Garg et al., 2019): labelled sentences that mention an identity group are paired with copies that mention
other groups, and any difference between their scores is penalized.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from swaymeter.learning.blocks import Blocks
from swaymeter.learning.scoring import log_loss, sigmoid
from swaymeter.llm.batches import (
    Runs,
    mix64,
    lengths_to_offsets,
    slice_bounds,
    term_hashes,
    text_slices,
)
from swaymeter.llm.descent import minimise
from swaymeter.llm.joins import SideTable
from swaymeter.sources.scratch import materialize

# Identity terms by category. Terms in the same category are interchangeable.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    ("white", "black", "asian", "latino", "hispanic", "arab", "african", "indigenous"),
    ("american", "mexican", "chinese", "indian", "european", "turkish"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
    ("citizens", "immigrants", "refugees", "foreigners"),
)
SENTENCE_END = r"[.!?]\s|\n"
# Stemming lets different forms of a word share features.
STEM_BYTES = (4, 6, 8)
NUM_FEATURES = 1 << 20
# Pseudo-count that smooths each feature's toxicity rate towards the average.
PRIOR_COUNT = 10
# The bias is modelled as a constant feature with this value, so it is barely regularized.
BIAS_SCALE = 10.0
# Estimated curvature of a single example's loss near the optimum. Only affects convergence speed.
TYPICAL_CURVATURE = 0.003
EXAMPLES_PER_TASK = 8_000
FEATURE_BATCH_SIZE = 4_096
# A block has at most 2 ** 15 rows, and one more bit stores the feature's sign in the row.
POSITION_BITS = 16


def features(texts: pa.Array) -> Runs:
    """Return each text's hashed feature indices: one per distinct term or stem, plus another if it is repeated.

    Features are not normalized by text length, so a long text does not dilute an insult.
    """
    terms = term_hashes(texts, STEM_BYTES).in_order()
    is_first = terms.is_new()
    is_second = ~is_first & np.roll(is_first, 1)
    hashes = Runs(terms.values + is_second, terms.lengths).where(is_first | is_second)
    return Runs((mix64(hashes.values) % NUM_FEATURES).astype(np.int32), hashes.lengths)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted feature weights and bias, in log odds, and the number of counterfactual pairs used in training."""

    weights: np.ndarray
    bias: float
    n_pairs: int = 0

    def probability(self, text: Column | str) -> Column:
        def predict_slice(texts: pa.Array) -> np.ndarray:
            feature_ids = features(texts)
            return sigmoid(
                self.bias
                + np.bincount(
                    feature_ids.owners(), self.weights[feature_ids.values], len(texts)
                )
            )

        @arrow_udf("double")
        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [predict_slice(texts[rows]) for rows in slice_bounds(texts)]
                )
            )

        return probabilities(text)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= threshold``.

        Existing columns with these names are overwritten. Only ``text`` is read, so identical texts get the same
        score. Null or empty text is scored like a text with no known terms. No shuffle is required.
        """
        scored = docs.withColumn("score", self.probability("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel` on at most ``max_examples`` distinct labelled texts, sampled by hash.

    Weights may be positive or negative. Each has an L2 penalty of ``penalty / 2`` times its square, divided by the
    fourth power of the feature's log odds ratio, following Wang and Manning (2012). This stops noisy features from
    accumulating in long texts. ``pairing`` is the total weight of a sentence's counterfactuals relative to one
    example; 0 disables them. Fitting fails if the loss has not converged within ``tolerance`` after ``max_passes``.
    """

    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 4.0
    penalty: float = 8.0
    max_examples: int = 16_000
    tolerance: float = 1e-3
    max_passes: int = 2_000

    def fit(self, labelled: DataFrame, label: str = "toxic") -> ToxicityModel:
        """Train on ``text`` and a 0 or 1 ``label``. Rows with any other label are dropped.

        Null text is treated as empty, and duplicate rows are weighted by their count. If the input is empty or
        has only one class, the model predicts the smoothed toxicity rate for every text.
        """
        examples = self._examples(labelled.where(col(label).isin(0, 1)), label)
        aggregates = (
            count("*"),
            zeroifnull(F.sum("weight")),
            zeroifnull(F.sum(col("weight") * col("label"))),
        )
        n_examples, n_total, n_toxic = examples.agg(*aggregates).first()
        if n_toxic in (0, n_total):
            return ToxicityModel(
                np.zeros(NUM_FEATURES), log((n_toxic + 1) / (n_total - n_toxic + 9))
            )
        rows = examples.select(
            "label",
            _pack_features("text").alias("added"),
            lit(b"").alias("taken"),
            "weight",
        )
        rows = rows.withColumn("n_pairs", lit(0)).unionByName(
            self._pairing_rows(examples)
        )
        with Blocks.of(
            rows.coalesce(2 + n_examples // EXAMPLES_PER_TASK), _Rows
        ) as blocks:
            counts = blocks.total(_count_features)
            seen = np.flatnonzero(counts["texts", 0])
            blocks.change(
                partial(_reindex_features, np.packbits(counts["texts", 0] > 0)),
                is_last=True,
            )
            solution = self._solve(
                blocks,
                *(counts[key, 0][seen] for key in ("texts", "toxic", "paired")),
                n_total,
            )
        return ToxicityModel(
            np.bincount(seen, solution[:-1], NUM_FEATURES),
            solution[-1],
            int(counts["pairs", 0][0]),
        )

    def fit_to_labels(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        """Join ``docs`` to a separate ``labels`` table on ``doc_id``, then call :meth:`fit`.

        Null ids never match. Duplicate ids produce one example per combination of text and label.
        """
        label_lookup = SideTable(labels.select("doc_id", label))
        return self.fit(
            label_lookup.attach(docs.select("doc_id", "text"), ["doc_id"]), label
        )

    def naming_sentences(self, examples: DataFrame) -> DataFrame:
        """Return each lowercased ``sentence`` of ``text`` that contains an identity term, with the text's ``weight``.

        A text with no identity term yields its first sentence with one prepended, so any corpus produces pairs.
        """
        extract = partial(
            _extract_identity_sentences,
            [term for group in self.identity_terms for term in group],
        )
        return examples.select("text", "weight").mapInArrow(
            extract, "sentence string, weight double"
        )

    def counterfactuals(self, sentences: DataFrame) -> DataFrame:
        """Explode each ``sentence`` into one ``counterfactual`` row per identity term and possible replacement.

        ``share`` sums to 1 across each term's rows. Existing ``counterfactual`` and ``share`` columns are
        overwritten. Null sentences produce no rows.
        """
        terms = [term for group in self.identity_terms for term in group]
        groups = transform(
            lit(["|".join(group) for group in self.identity_terms]),
            lambda group: split(group, r"\|"),
        )
        mentions = regexp_extract_all(
            "sentence", lit(rf"(?U)\b(?:{'|'.join(map(re.escape, terms))})\b"), 0
        )
        related_terms = flatten(
            F.filter(groups, lambda group: array_contains(group, col("named")))
        )
        swapped = regexp_replace(
            "row.sentence", concat(lit(r"(?U)\b\Q"), "named", lit(r"\E\b")), col("new")
        )
        return (
            sentences.select(
                struct("*").alias("row"),
                explode(array_distinct(mentions)).alias("named"),
            )
            .withColumn("others", array_remove(related_terms, col("named")))
            .withColumn("new", explode("others"))
            .select(
                col("row")
                .withField("counterfactual", swapped)
                .withField("share", 1 / size("others"))
            )
            .toDF("row")
            .select("row.*")
        )

    def _solve(
        self,
        blocks: Blocks,
        n_texts: np.ndarray,
        n_toxic: np.ndarray,
        n_paired: np.ndarray,
        n_total: float,
    ) -> np.ndarray:
        """Return the fitted feature weights followed by the bias, given per-feature example and pair counts."""
        scales = np.append(_log_odds_ratios(n_texts, n_toxic) ** 2, BIAS_SCALE) / sqrt(
            self.penalty
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = blocks.blocks.context.broadcast(params * scales)
            total = blocks.total(partial(_compute_loss_and_gradient, weights))
            weights.destroy()
            return (
                total["loss", 0][0] + params @ params / 2,
                total["gradient", 0] * scales + params,
            )

        # Pairs converge to a logit gap near zero, where the curvature of the logistic loss is 1/4.
        curvatures = (
            1
            + (
                TYPICAL_CURVATURE * np.append(n_texts, n_total)
                + np.append(n_paired, 0) / 4
            )
            * scales**2
        )
        return scales * minimise(objective, curvatures, self.tolerance, self.max_passes)

    def _examples(self, labelled: DataFrame, label: str) -> DataFrame:
        """Sample and deduplicate texts, with their row count as ``weight``. Sampling compares only hashes."""
        hashed = labelled.select(
            "text",
            col(label).cast("double").alias("label"),
            xxhash64("text").alias("lot"),
        )
        (max_hash,) = (
            hashed.select("lot")
            .distinct()
            .orderBy("lot")
            .limit(self.max_examples)
            .agg(F.max("lot"))
            .first()
        )
        sampled = hashed.where(col("lot") <= max_hash).groupBy("text", "label")
        return materialize(sampled.agg(count("*").cast("double").alias("weight")))

    def _pairing_rows(self, examples: DataFrame) -> DataFrame:
        """Return the feature difference between each sentence and its counterfactual, once per label and without bias.

        For a logit gap ``d``, the two losses sum to ``2 * log(2 * cosh(d / 2))``. This is minimal at zero
        and grows like ``abs(d)``, so standard logistic regression applies the pairing penalty.
        """
        sentences = materialize(
            self.naming_sentences(examples.where(lit(self.pairing > 0)))
        )
        weight = col("weight") * col("share") * self.pairing / 2
        pairs = self.counterfactuals(sentences).select(
            _diff_features("sentence", "counterfactual"), weight
        )
        return (
            pairs.toDF("difference", "weight")
            .groupBy("difference.added", "difference.taken")
            .agg(
                F.round(F.sum("weight"), 6).alias("weight"), count("*").alias("n_pairs")
            )
            .sortWithinPartitions("added", "taken")
            .withColumn("label", explode(lit([0.0, 1.0])))
        )


class _Rows(NamedTuple):
    """Training rows in a sparse column-major layout, so each pass accesses the large vectors sequentially.

    Each ``feature`` has ``n_places`` entries in ``places``. Entry ``2 * r`` means a value of +1 in row ``r``,
    and ``2 * r + 1`` means -1.
    """

    label: np.ndarray
    weight: np.ndarray
    n_pairs: np.ndarray
    feature: np.ndarray
    n_places: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Rows":
        def pack_entries(name: str, sign_bit: int) -> np.ndarray:
            packed = np.frombuffer(
                b"".join(rows[name].to_pylist()), np.int32
            ) << np.int64(POSITION_BITS)
            packed |= np.arange(sign_bit, 2 * len(rows), 2, np.uint16).repeat(
                np.array(pc.binary_length(rows[name])) // 4
            )
            return packed

        entries = np.concatenate([pack_entries("added", 0), pack_entries("taken", 1)])
        entries.sort()
        counts = np.diff(
            entries.searchsorted(np.arange(NUM_FEATURES + 1) << POSITION_BITS)
        ).astype(np.int32)
        columns = (rows[name].to_numpy() for name in ("label", "weight", "n_pairs"))
        feature_ids = np.flatnonzero(counts)
        return cls(
            *columns,
            feature_ids.astype(np.int32),
            counts[feature_ids],
            entries.astype(np.uint16),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the signed sum of feature weights for each row."""
        sums = np.zeros(2 * len(self.label))
        for feature_ids, counts, entries in self._parts():
            sums += np.bincount(
                entries, weights.take(feature_ids).repeat(counts), len(sums)
            )
        return sums[0::2] - sums[1::2]

    def totals(
        self, values: np.ndarray, n_features: int, taken: int = -1
    ) -> np.ndarray:
        """Sum the per-row ``values`` by feature, multiplying by ``taken`` where the feature's sign is negative."""
        signed = np.column_stack([values, taken * values]).ravel()
        totals = np.zeros(n_features)
        for feature_ids, counts, entries in self._parts():
            totals[feature_ids] = np.add.reduceat(
                signed.take(entries), lengths_to_offsets(counts)[:-1]
            )
        return totals

    def _parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield features in batches small enough for the working arrays to stay in the CPU cache."""
        end = 0
        for offset in range(0, len(self.feature), FEATURE_BATCH_SIZE):
            batch = slice(offset, offset + FEATURE_BATCH_SIZE)
            start, end = end, end + self.n_places[batch].sum()
            yield self.feature[batch], self.n_places[batch], self.places[start:end]


def _count_features(rows: _Rows) -> Iterator:
    example_weights = rows.weight * (rows.n_pairs == 0)
    yield "texts", 0, rows.totals(example_weights, NUM_FEATURES)
    yield "toxic", 0, rows.totals(example_weights * rows.label, NUM_FEATURES)
    yield "paired", 0, rows.totals(rows.weight - example_weights, NUM_FEATURES, taken=1)
    yield "pairs", 0, rows.n_pairs @ rows.label


def _log_odds_ratios(n_texts: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    base_rate = (n_toxic.sum() + 1) / (n_texts.sum() + 2)
    return np.log(
        (n_toxic / base_rate + PRIOR_COUNT)
        / ((n_texts - n_toxic) / (1 - base_rate) + PRIOR_COUNT)
    )


def _reindex_features(seen_bits: np.ndarray, rows: _Rows) -> _Rows:
    """Reindex the features seen in the examples from 0. Unseen features share the next index and get zero weight."""
    is_seen = np.unpackbits(seen_bits).astype(np.int32)
    new_indices = np.where(is_seen, is_seen.cumsum() - 1, is_seen.sum()).astype(
        np.int32
    )
    return rows._replace(feature=new_indices[rows.feature])


def _compute_loss_and_gradient(shared: Broadcast, rows: _Rows) -> Iterator:
    weights = np.append(shared.value[:-1], 0)
    bias = shared.value[-1]
    is_example = rows.n_pairs == 0
    scores = rows.scores(weights) + is_example * bias
    errors = rows.weight * (sigmoid(scores) - rows.label)
    gradient = rows.totals(errors, len(weights))
    gradient[-1] = errors @ is_example
    # Subtract log(2) so that a pair with no logit gap has zero loss.
    yield "loss", 0, rows.weight @ (log_loss(scores, rows.label) - log(2) * ~is_example)
    yield "gradient", 0, gradient


def _extract_identity_sentences(
    terms: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pattern = "|".join(map(re.escape, terms))
    prefixes = pa.array([f"{term} " for term in terms])
    for batch in text_slices(batches):
        texts = pc.utf8_lower(batch["text"].fill_null(""))
        candidates = np.flatnonzero(pc.match_substring_regex(texts, pattern))
        sentence_lists = pc.split_pattern_regex(texts.take(candidates), SENTENCE_END)
        sentences = sentence_lists.flatten()
        row_ids = candidates[pc.list_parent_indices(sentence_lists).to_numpy()]
        matched = np.flatnonzero(
            pc.match_substring_regex(sentences, rf"\b(?:{pattern})\b")
        )
        yield pa.record_batch(
            {
                "sentence": sentences.take(matched),
                "weight": batch["weight"].take(row_ids[matched]),
            }
        )
        unmatched = np.setdiff1d(np.arange(len(batch)), row_ids[matched])
        first_sents = pc.list_element(
            pc.split_pattern_regex(texts.take(unmatched), SENTENCE_END, max_splits=1), 0
        )
        prefixed = pc.binary_join_element_wise(
            prefixes.take(np.array(pc.binary_length(first_sents)) % len(terms)),
            first_sents,
            "",
        )
        yield pa.record_batch(
            {"sentence": prefixed, "weight": batch["weight"].take(unmatched)}
        )


def _to_binary_array(indices: Runs) -> pa.Array:
    offsets = (4 * lengths_to_offsets(indices.lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, indices.values))],
    )


def _pack_features(text: str) -> Column:
    @arrow_udf("binary")
    def pack_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_to_binary_array(features(texts[rows])) for rows in slice_bounds(texts)]
        )

    return pack_batch(text)


def _diff_features(old_text: str, new_text: str) -> Column:
    """Return the features found only in ``new_text`` as ``added``, and those only in ``old_text`` as ``taken``."""

    def subtract(left: Runs, right: Runs) -> pa.Array:
        keys = (
            pa.array(runs.owners() * NUM_FEATURES + runs.values)
            for runs in (left, right)
        )
        return _to_binary_array(left.where(~np.array(pc.is_in(*keys))))

    def diff_slice(old: Runs, new: Runs) -> pa.Array:
        return pa.StructArray.from_arrays(
            [subtract(new, old), subtract(old, new)], ["added", "taken"]
        )

    @arrow_udf("added binary, taken binary")
    def diff_batch(old: pa.Array, new: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                diff_slice(features(old[rows]), features(new[rows]))
                for rows in slice_bounds(old)
            ]
        )

    return diff_batch(old_text, new_text)
