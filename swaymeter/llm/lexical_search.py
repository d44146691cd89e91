"""Top-k document retrieval for many query items, using BM25 with integer scores.

The usual roles of query and document are reversed. The corpus is far too large to index for a single run, so the
items are indexed instead and each document is streamed through that index once. Each task keeps a top-k heap per
item, and only the heap contents are shuffled.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    octet_length,
    row_number,
    zeroifnull,
)

from swaymeter.llm.batches import (
    TextBytes,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from swaymeter.operators.ordering import counter_bucket, with_running_aggregate
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import union_by_name

# Approximate per-item memory overhead in an index and its heaps, excluding the text.
ITEM_BYTES = 128
# Approximate number of postings and scores a task processes per chunk.
SCORES_AT_ONCE = 1 << 19
HEAPS_PER_MERGE = 1_024
# Sentinel term IDs for the total document and term counts in the corpus statistics.
_DOCUMENTS, _TERMS = -2, -1


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts`` and return the flattened terms and the number of terms per text.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """
    text = TextBytes(pc.ascii_lower(texts))
    is_term_byte = (
        (text.data >= 0x80) | (text.data - ord("a") < 26) | (text.data - ord("0") < 10)
    )
    boundaries = np.flatnonzero(np.diff(is_term_byte, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(text.data[is_term_byte]),
    ]
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return terms, np.diff(np.searchsorted(starts, text.offsets))


class TermCounts(NamedTuple):
    """Sparse (``text``, ``term``, ``count``) frequencies of indexed terms, plus the ``lengths`` of all texts."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


class ItemIndex(NamedTuple):
    """An inverted index of query items.

    Postings for term ``t`` begin at ``starts[t]``. Each has an ``item`` and its term frequency, ``repeats``.
    """

    item_nos: np.ndarray
    terms: pa.Array
    starts: np.ndarray
    item: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "ItemIndex":
        terms, lengths = split_terms(items["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        item_indices = np.repeat(np.arange(len(items)), lengths)
        pair_keys = (
            encoded.indices.to_numpy().astype(np.int64) * len(items) + item_indices
        )
        postings, counts = np.unique(pair_keys, return_counts=True)
        term, item = np.divmod(postings, len(items))
        return cls(
            items["item_no"].to_numpy(),
            encoded.dictionary,
            lengths_to_offsets(np.bincount(term)),
            item,
            counts,
        )

    def counts_in(self, texts: pa.Array) -> TermCounts:
        terms, lengths = split_terms(texts)
        term_ids = pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
        vocab_size = max(len(self.terms), 1)
        pair_keys = (np.repeat(np.arange(len(texts)) * vocab_size, lengths) + term_ids)[
            term_ids >= 0
        ]
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        return TermCounts(*np.divmod(unique_keys, vocab_size), counts, lengths)

    def scores(
        self, counts: TermCounts, term_scores: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Sum ``term_scores`` per text and item. Yield each chunk's slice of texts and text-by-item score matrix."""
        n_texts = len(counts.lengths)
        n_items = len(self.item_nos)
        n_postings = np.diff(self.starts)[counts.term]
        cost_offsets = lengths_to_offsets(
            np.bincount(counts.text, n_postings, n_texts).astype(np.int64) + n_items
        )[:-1]
        chunk_starts = np.flatnonzero(
            np.diff(cost_offsets // SCORES_AT_ONCE, prepend=-1)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], n_texts]):
            chunk = slice(*np.searchsorted(counts.text, [start, end]))
            postings = concat_ranges(self.starts[counts.term[chunk]], n_postings[chunk])
            flat_indices = (
                np.repeat((counts.text[chunk] - start) * n_items, n_postings[chunk])
                + self.item[postings]
            )
            scores = np.zeros((end - start) * n_items, np.int64)
            np.add.at(
                scores,
                flat_indices,
                np.repeat(term_scores[chunk], n_postings[chunk])
                * self.repeats[postings],
            )
            yield slice(start, end), scores.reshape(-1, n_items)


class BM25Scorer(NamedTuple):
    """A BM25 scorer for one corpus, holding the IDF ``weights`` of indexed terms and the document and term totals."""

    weights: np.ndarray
    n_docs: int
    n_terms: int
    saturation: int
    length_percent: int

    def worth(self, counts: TermCounts) -> np.ndarray:
        """Return the score contribution of each entry in ``counts`` for an item that contains the term once."""
        b_pct = self.length_percent
        lengths = counts.lengths.tolist()
        length_norms = np.array(
            [
                100 - b_pct + b_pct * length * self.n_docs // self.n_terms
                for length in lengths
            ]
        )
        saturated_tf = (
            10**9
            * counts.count
            // (1000 * counts.count + self.saturation * length_norms[counts.text])
        )
        return self.weights[counts.term] * saturated_tf


class TopKHeaps:
    """Tracks the top ``k`` documents for each item in a min-heap, with the lowest-ranked document at the root."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.ones(n_items, np.int64)
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix, skipping scores below each item's threshold."""
        overfull_items = np.flatnonzero((scores >= self._floors).sum(axis=0) > self._k)
        if len(overfull_items):
            self._floors[overfull_items] = np.partition(
                scores[:, overfull_items], -self._k, axis=0
            )[-self._k]
        rows, items = np.nonzero(scores >= self._floors)
        for item, score, doc_id in zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids[rows].tolist()
        ):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._floors[item] = heap[0][0]

    def contents(self, item_nos: np.ndarray) -> pa.RecordBatch:
        rows = [
            (item, -neg_id, score)
            for item, heap in zip(item_nos.tolist(), self._heaps)
            for score, neg_id in heap
        ]
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, 3).T),
            names=["item_no", "doc_id", "score"],
        )


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the top ``k`` documents per item by BM25, with ``k1 = saturation / 10`` and ``b = length_percent / 100``.

    Scores are integers, so they do not depend on summation order. Each index shard holds up to ``index_bytes`` of
    items plus one more item, which bounds the data collected and broadcast. Shards are processed sequentially.
    """

    k: int = 10
    saturation: int = 8
    length_percent: int = 75
    index_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            min(self.k, self.index_bytes) < 1
            or self.saturation < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(f"invalid settings: {self}")

    def rank(self, items: DataFrame, docs: DataFrame) -> DataFrame:
        """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each item's top documents.

        Only positive scores are returned, with ties broken by ascending ``doc_id``. Every occurrence of a term in an
        item counts. Null and empty texts have no terms: such items produce no rows, and such documents are excluded
        from the corpus statistics. Documents with a null ID count in the statistics but are never returned. Inputs are
        not deduplicated, so a duplicate document can take several ranks, and each row with a duplicate or null
        ``item_id`` is ranked separately. Other columns are ignored. If either input is empty, so is the result.

        Full texts are scanned twice per index shard, for statistics and for scoring, and are never shuffled.
        """
        numbered = materialize(
            items.select(
                monotonically_increasing_id().alias("item_no"), "item_id", "text"
            )
        )
        size = zeroifnull(octet_length("text")) + ITEM_BYTES
        order = ["item_no"]
        sharded = with_running_aggregate(
            numbered,
            "offset",
            "sum",
            size,
            keys=[],
            order=order,
            bucket=counter_bucket("item_no"),
            inclusive=False,
        )
        sharded = materialize(
            sharded.withColumn("turn", expr(f"offset div {self.index_bytes}"))
        )
        corpus = docs.select(col("doc_id").cast("bigint"), "text")
        shard_results = [
            self._best(
                ItemIndex.of(
                    sharded.where(col("turn") == shard)
                    .select("item_no", "text")
                    .toArrow()
                ),
                corpus,
            )
            for (shard,) in sharded.select("turn").distinct().collect()
        ]
        empty_df = numbered.limit(0).selectExpr(
            "item_no", "0L AS doc_id", "0L AS score", "0 AS rank"
        )
        top_docs = union_by_name(empty_df, *shard_results).join(
            numbered.select("item_no", "item_id"), "item_no"
        )
        return top_docs.select("item_id", "rank", "doc_id", "score")

    def _best(self, index: ItemIndex, corpus: DataFrame) -> DataFrame:
        index_bc = corpus.sparkSession.sparkContext.broadcast(tuple(index))
        try:
            counts = corpus.select("text").mapInArrow(
                partial(_count_partition_stats, index_bc), "term bigint, n bigint"
            )
            totals = dict(counts.groupBy("term").agg(F.sum("n")).collect())
            n_docs = totals.get(_DOCUMENTS, 0)
            n_terms = totals.get(_TERMS, 1)
            idf_ratios = (
                (2 * n_docs + 2) / (2 * totals.get(term, 0) + 1)
                for term in range(len(index.terms))
            )
            idf_weights = np.array(
                [floor(1000 * log(ratio)) for ratio in idf_ratios], np.int64
            )
            scorer = BM25Scorer(
                idf_weights, n_docs, n_terms, self.saturation, self.length_percent
            )
            search = partial(_search, index_bc, scorer, self.k)
            hits = corpus.dropna(subset="doc_id").mapInArrow(
                search, "item_no bigint, doc_id bigint, score bigint"
            )
            grouped_hits = hits.withColumn(
                "group", expr(f"spark_partition_id() div {HEAPS_PER_MERGE}")
            )
            return materialize(
                self._merge(
                    self._merge(grouped_hits, "item_no", "group"), "item_no"
                ).drop("group")
            )
        finally:
            index_bc.destroy()

    def _merge(self, hits: DataFrame, *keys: str) -> DataFrame:
        rank_window = Window.partitionBy(*keys).orderBy(desc("score"), "doc_id")
        return hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= self.k
        )


def _search(
    shared: Broadcast, scorer: BM25Scorer, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score one partition's documents against the broadcast index and yield the top ``k`` per item."""
    index = ItemIndex(*shared.value)
    heaps = TopKHeaps(len(index.item_nos), k)
    for batch in text_slices(batches):
        counts = index.counts_in(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for row_slice, scores in index.scores(counts, scorer.worth(counts)):
            heaps.offer(doc_ids[row_slice], scores)
    yield heaps.contents(index.item_nos)


def _count_partition_stats(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's document frequency per indexed term, count of documents with terms, and total terms."""
    index = ItemIndex(*shared.value)
    totals = np.zeros(len(index.terms) + 2, np.int64)
    for batch in text_slices(batches):
        counts = index.counts_in(batch["text"])
        np.add.at(totals, counts.term, 1)
        totals[[_DOCUMENTS, _TERMS]] += (
            np.count_nonzero(counts.lengths),
            counts.lengths.sum(),
        )
    term_ids = np.append(np.arange(len(index.terms)), [_DOCUMENTS, _TERMS])
    yield pa.record_batch({"term": term_ids[totals > 0], "n": totals[totals > 0]})
