"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

Each text is reduced to its distinct mid-frequency terms, which are hashed in sorted order. The digest is therefore
unaffected by edits to very common or very rare words. Each additional digest uses a random subset of the
lexicon and is unaffected by edits outside that subset. The subsets range from nearly the full lexicon to a tiny
fraction of it, so the proportion of matching digests decreases gradually as two texts diverge.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    zip_with,
)

from swaymeter.functions.arrays import to_lists
from swaymeter.llm.batches import (
    GOLDEN_RATIO,
    Runs,
    random_constants,
    mix64,
    find_hash_indices,
    concat_ranges,
    run_sums,
    slice_bounds,
    term_hashes,
    text_slices,
)
from swaymeter.llm.joins import SideTable
from swaymeter.llm.text import null_to_empty
from swaymeter.sources.scratch import materialize

DIGEST_CHARS = 8
EMPTY_DIGEST = "0" * DIGEST_CHARS


@dataclass(frozen=True)
class IMatch:
    """Builds fingerprints from the terms with ``min_idf <= ln(document count / document frequency) <= max_idf``.

    A fingerprint has ``n_lexicons`` digests. The first uses the full lexicon, and the sampling fractions of the rest
    decrease geometrically to ``least_share``. A lexicon of up to ``broadcast_terms`` terms (8 bytes each) is
    broadcast to the executors. A larger one is joined instead, with the same result.
    """

    min_idf: float = 2.0
    max_idf: float = 10.0
    n_lexicons: int = 96
    least_share: float = 1 / 2048
    broadcast_terms: int = 4_000_000
    seed: int = 42

    def lexicon(self, docs: DataFrame) -> SideTable:
        """Return the hashes of terms in the IDF range as ``term``. Null texts and duplicate rows count as documents."""

        def count_doc_frequencies(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, 1 << 22):
                terms, counts = np.unique(
                    term_hashes(batch["text"]).as_sets().values, return_counts=True
                )
                yield pa.record_batch({"term": terms.view(np.int64), "n": counts})

        partial_counts = docs.select("text").mapInArrow(
            count_doc_frequencies, "term bigint, n bigint"
        )
        term_idfs = partial_counts.groupBy("term").agg(
            log(docs.count() / F.sum("n")).alias("idf")
        )
        return SideTable(
            term_idfs.where(F.col("idf").between(self.min_idf, self.max_idf)).select(
                "term"
            )
        )

    def with_fingerprints(
        self, docs: DataFrame, lexicon: SideTable, **text_cols: str
    ) -> DataFrame:
        """Add fingerprint columns computed from the full texts, replacing existing columns of the same name.

        ``text_cols`` maps each output column to its text column and defaults to ``fingerprint="text"``.

        A fingerprint is the concatenation of its digests, eight hex digits each. ``EMPTY_DIGEST`` marks a lexicon
        subset that contains none of the text's terms. The fingerprint depends only on the text and the lexicon.
        A text with no lexicon terms falls back to all of its terms, so unrelated out-of-vocabulary texts do not
        match. Null text is treated as empty. Empty input produces an empty result.
        """
        text_cols, digest = text_cols or {"fingerprint": "text"}, self._digester()
        if lexicon.count > self.broadcast_terms:
            for output_col, text_col in text_cols.items():
                docs = self._by_join(docs, lexicon, output_col, text_col)
            return docs
        terms = np.sort(lexicon.rows.toArrow()["term"].to_numpy().view(np.uint64))
        lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(terms)

        def fingerprint_slice(texts: pa.Array) -> pa.Array:
            sets = term_hashes(texts).as_sets()
            in_lexicon = find_hash_indices(lexicon_broadcast.value, sets.values) >= 0
            needs_fallback = run_sums(in_lexicon, sets.lengths) == 0
            return digest(
                sets.where(in_lexicon | np.repeat(needs_fallback, sets.lengths))
            )

        @arrow_udf("string")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    fingerprint_slice(texts[row_slice])
                    for row_slice in slice_bounds(texts)
                ]
            )

        return docs.withColumns(
            {
                output_col: fingerprint(text_col)
                for output_col, text_col in text_cols.items()
            }
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints as the weighted fraction of matching digests.

        Only lexicons containing a term from either text are counted. If there are none, the similarity is 1.
        Smaller lexicons have higher weights. The smallest ones counted contain about one term from the two texts,
        so the result approximates the fraction of terms they have in common, regardless of text length.
        """
        digests = (
            regexp_extract_all(col, lit(f".{{{DIGEST_CHARS}}}"), 0)
            for col in (left, right)
        )
        matches = zip_with(
            *digests, lambda a, b: when(a != b, 0).when(a != EMPTY_DIGEST, 1)
        )
        lexicons = arrays_zip(
            matches.alias("agrees"), lit((1 / self._shares).tolist()).alias("weight")
        )

        def make_totals(matched_weight: Column, total_weight: Column) -> Column:
            return struct(matched_weight.alias("equal"), total_weight.alias("used"))

        return aggregate(
            F.filter(lexicons, lambda lexicon: isnotnull(lexicon.agrees)),
            make_totals(lit(0.0), lit(0.0)),
            lambda acc, lexicon: make_totals(
                acc.equal + lexicon.agrees * lexicon.weight, acc.used + lexicon.weight
            ),
            lambda totals: coalesce(try_divide(totals.equal, totals.used), lit(1.0)),
        )

    @property
    def _shares(self) -> np.ndarray:
        return np.geomspace(1, self.least_share, self.n_lexicons)

    def _digester(self) -> Callable[[Runs], pa.Array]:
        return partial(_digests, shares=self._shares, seed=self.seed)

    def _by_join(
        self, docs: DataFrame, lexicon: SideTable, output_col: str, text_col: str
    ) -> DataFrame:
        """Add a fingerprint column by joining each text's terms with the lexicon. Requires a shuffle."""
        digest = self._digester()

        @arrow_udf("array<bigint>")
        def extract_terms(texts: pa.Array) -> pa.Array:
            sets_by_slice = (
                term_hashes(texts[row_slice]).as_sets()
                for row_slice in slice_bounds(texts)
            )
            return pa.concat_arrays(
                [
                    to_lists(sets.values.view(np.int64), sets.lengths)
                    for sets in sets_by_slice
                ]
            )

        @arrow_udf("string")
        def compute_digests(term_lists: pa.Array) -> pa.Array:
            hashes = term_lists.flatten().to_numpy().view(np.uint64)
            return digest(Runs(hashes, term_lists.value_lengths().to_numpy()).as_sets())

        df = materialize(
            docs.select(
                struct("*").alias("row"),
                monotonically_increasing_id().alias("row_key"),
                extract_terms(null_to_empty(text_col)).alias("terms"),
            )
        )
        terms = df.select("row_key", explode("terms").alias("term"))
        matched_terms = lexicon.attach(
            terms, ["term"], "left_semi", F.col("row_key")
        ).groupBy("row_key")
        df = df.join(
            matched_terms.agg(collect_list("term").alias("known")), "row_key", "left"
        )
        df = df.select(
            "row", compute_digests(coalesce("known", "terms")).alias("digests")
        )
        return df.select(
            F.col("row").withField(output_col, F.col("digests")).alias("row")
        ).select("row.*")


def _digests(sets: Runs, shares: np.ndarray, seed: int) -> pa.Array:
    """Compute a fingerprint for each sorted set of term hashes. ``shares`` holds each lexicon's sampling fraction."""
    digests = np.empty((len(sets.lengths), len(shares)), ">u4")
    sample_keys = sets.values.astype(np.uint32)
    multipliers, xor_masks = (
        random_constants(2 * len(shares), seed).astype(np.uint32).reshape(2, -1)
    )
    for i, fraction in enumerate(shares):
        sampled = sets.where(
            (sample_keys ^ xor_masks[i]) * (multipliers[i] | 1)
            <= np.uint32(fraction * 0xFFFFFFFF)
        )
        hashes = mix64(
            sampled.values
            + (concat_ranges(0, sampled.lengths) + (i << 32)).view(np.uint64)
            * GOLDEN_RATIO
        )
        digests[:, i] = np.maximum(
            run_sums(hashes, sampled.lengths) >> 32, sampled.lengths > 0
        )
    return pa.array([row.tobytes().hex() for row in digests], pa.string())
