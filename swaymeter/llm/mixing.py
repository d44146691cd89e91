"""Sample sources to target weights using hash thresholds, computed from histograms instead of a sort.

Each document gets a seeded sampling hash (the ``lot`` column). A source is repeated for as many full epochs as its
target allows, plus a partial epoch of the documents whose hash is below a threshold. Mixtures with the same seed
are therefore nested: the sample for a larger budget contains the sample for every smaller one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from swaymeter.llm.text import has_word, word_count
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10
# One row of settings per source is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping each source at ``max_epochs`` and redistributing the excess to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


@dataclass(frozen=True)
class DataMixture:
    """A sample of ``budget`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` is a mapping from source to weight, or a callable that builds one from the sorted sources. Sources
    without a weight are excluded. No source is repeated more than ``max_epochs`` times. Documents are never
    truncated, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Null, empty and blank texts have no words and are never sampled. Rows with
    the same ``doc_id`` and ``text``, including nulls, get the same hash and are sampled together. Other columns have
    no effect. Empty input gives an empty result. Results do not depend on partitioning.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 42

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``size`` in words, source size and target, sampled words (``taken``) and ``copies``."""
        doc_sizes = self._sized(docs)
        copies = _copy_count(col("size") > 0)
        return _join_source_settings(doc_sizes, self._thresholds(doc_sizes)).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row unchanged and repeated once per copy. Texts are not shuffled."""
        rows = docs.select(
            struct("*").alias("row"), col("source").cast("string"), self._lot()
        )
        repeats = array_repeat(lit(0), _copy_count(has_word("row.text")).cast("int"))
        return (
            _join_source_settings(rows, self._thresholds(self._sized(docs)))
            .select("row", explode(repeats))
            .select("row.*")
        )

    def _lot(self) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
        ).alias("lot")

    def _sized(self, docs: DataFrame) -> DataFrame:
        source = col("source").cast("string")
        return materialize(
            docs.select("doc_id", source, self._lot(), word_count("text").alias("size"))
        )

    def _thresholds(self, doc_sizes: DataFrame) -> DataFrame:
        """Return each source's size, target, number of full epochs and hash threshold for the partial epoch."""
        sizes = dict(
            doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
            )
        sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = (
            self.weights(sorted_sources) if callable(self.weights) else self.weights
        )
        targets = allocate_budget(
            sizes, weights, Fraction(self.budget) * sum(sizes.values()), self.max_epochs
        )
        epochs = {
            source: divmod(targets[source], size or 1) for source, size in sizes.items()
        }
        thresholds = _find_thresholds(
            doc_sizes,
            {source: float(rem) for source, (_, rem) in epochs.items() if rem},
        )
        return create_small_dataframe(
            doc_sizes.sparkSession,
            [
                (
                    name,
                    sizes[name],
                    float(targets[name]),
                    epochs[name][0],
                    thresholds.get(name, 0),
                )
                for name in sizes
            ],
            "name string, source_size bigint, target double, epochs bigint, threshold bigint",
        )


def _join_source_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    return df.join(broadcast(settings), col("source").eqNullSafe(col("name")))


def _copy_count(has_words: Column) -> Column:
    return when(
        has_words, col("epochs") + (col("lot") < col("threshold")).cast("int")
    ).otherwise(0)


def _find_thresholds(
    doc_sizes: DataFrame, target_words: Mapping[Source, float]
) -> dict[Source, int]:
    """Find the hash threshold for each source that brings its sampled word count closest to the target.

    Each pass sums word counts by source and by the next ten bits of the hash. Only the bucket in which the
    cumulative sum crosses the target is refined further, until it contains a single hash value.
    """
    thresholds = {}
    searches = [(source, 0, words) for source, words in target_words.items()]
    shift = SAMPLING_HASH_BITS
    while searches:
        settings = create_small_dataframe(
            doc_sizes.sparkSession,
            searches,
            "name string, prefix bigint, wanted double",
        )
        boundary_buckets = (
            _join_source_settings(doc_sizes, settings)
            .where((col("size") > 0) & (shiftright("lot", shift) == col("prefix")))
            .groupBy(
                "source",
                "wanted",
                shiftright("lot", shift - BUCKET_BITS).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("lot").alias("first"),
                F.max("lot").alias("last"),
            )
            .withColumn(
                "through",
                F.sum("words").over(Window.partitionBy("source").orderBy("bucket")),
            )
            .withColumn("missing", col("wanted") - (col("through") - col("words")))
            .where("missing > 0 AND missing <= words")
        )
        shift, searches = shift - BUCKET_BITS, []
        for row in boundary_buckets.collect():
            if row.first == row.last:
                thresholds[row.source] = row.first + (2 * row.missing >= row.words)
            else:
                searches.append((row.source, row.bucket, row.missing))
    return thresholds
