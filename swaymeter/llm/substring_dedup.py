"""Deduplicate repeated passages across a corpus using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text, and a chunk starts at each word where the hash
is a local minimum. Boundaries therefore depend only on nearby text: an insertion changes only the chunks it
touches, so a passage is chunked the same way wherever it occurs. Whitespace is normalised to a single space, so
line wrapping has no effect.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    isnotnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from swaymeter.llm.batches import TextBytes, random_constants, text_slices
from swaymeter.llm.joins import SideTable
from swaymeter.llm.text import evaluate_once
from swaymeter.sources.scratch import materialize

# The window equals the hash's bit width, since a byte is shifted out after that many steps.
GEAR_WINDOW = 16
# Characters with this UTF-8 lead byte or higher belong to scripts written without spaces. Each counts as a word.
_FIRST_IDEOGRAPH_BYTE = 0xE3
_CHUNK_SCHEMA = "doc_id bigint, version int, start int, n_bytes int, n_words int, digest bigint, seen_in_text boolean"


def gear_hashes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + table[byte]`` at every byte, using partial sums of doubling length."""
    hashes, step = table.take(data), 1
    while step < GEAR_WINDOW:
        hashes[step:] += hashes[:-step] << step
        step *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text where the hash is the minimum within ``reach`` words on either side, or after ``max_words``.

    Chunks have about ``2 * reach + 1`` words. Unlike with mask-based chunking, they are rarely much longer, so
    little of a duplicate passage is missed in the two chunks that straddle its ends.
    """

    reach: int = 3
    max_words: int = 32
    seed: int = 42

    def chunks(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each chunk's ``text`` index, byte range (including trailing whitespace), word count and digest."""
        original = TextBytes(texts)
        text, original_positions = original.single_spaced()
        in_word = text.in_word()
        word_edges = np.diff(in_word, prepend=False)
        word_starts = np.flatnonzero(
            word_edges & in_word | (text.data >= _FIRST_IDEOGRAPH_BYTE)
        )
        boundaries = np.flatnonzero(self._is_cut(text, word_starts))
        starts = word_starts[boundaries]
        text_indices = np.searchsorted(text.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, len(text.data))[1:], text.offsets[text_indices + 1] - 1
        )
        word_ends = np.flatnonzero(word_edges & ~in_word)
        trimmed_ends = np.where(
            in_word[ends - 1],
            ends,
            word_ends[np.searchsorted(word_ends, ends, "right") - 1],
        )
        return {
            "text": text_indices,
            "start": original_positions[starts] - original.offsets[text_indices],
            "n_bytes": original_positions[ends] - original_positions[starts],
            "n_words": np.diff(boundaries, append=len(word_starts)),
            "digest": text.hashes(starts, trimmed_ends).view(np.int64),
        }

    def _is_cut(self, text: TextBytes, word_starts: np.ndarray) -> np.ndarray:
        table = random_constants(256, self.seed).astype(np.uint16)
        hashes = gear_hashes(text.data, table).take(word_starts).astype(np.int32)
        # A sentinel larger than any hash pads between texts and masks words whose window overlaps the previous text.
        text_indices = np.searchsorted(text.offsets, word_starts, "right") - 1
        positions = np.arange(len(word_starts)) + self.reach * (text_indices + 1)
        padded = np.full(
            len(word_starts) + self.reach * (len(text.offsets) + 1),
            1 << GEAR_WINDOW,
            np.int32,
        )
        padded[positions] = np.where(
            word_starts - text.offsets[text_indices] < GEAR_WINDOW,
            1 << GEAR_WINDOW,
            hashes,
        )
        is_local_min = np.ones(len(padded), bool)
        for step in range(1, self.reach + 1):
            is_local_min[step:] &= padded[step:] < padded[:-step]
            is_local_min[:-step] &= padded[:-step] <= padded[step:]
        word_indices = np.arange(len(word_starts))
        last_boundary = np.maximum.accumulate(
            word_indices
            * (is_local_min[positions] | (np.diff(text_indices, prepend=-1) > 0))
        )
        return (word_indices - last_boundary) % self.max_words == 0


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove runs of at least ``min_words`` whose chunks all occur earlier in the same text or in a lower ``doc_id``.

    About twelve words of a passage go undetected in its boundary chunks, so the default detects passages of over
    50 words and preserves common phrases. The first occurrence of every chunk is kept.

    Returns every row with all its columns and the deduplicated ``text``. Adds these columns, replacing any
    input columns of the same name: ``removed_spans`` (``start`` and ``end`` as UTF-8 byte offsets in the original),
    ``n_removed_words``, and ``n_shared_words``, which also counts first occurrences.
    Rows with null or empty text or a null ``doc_id`` pass through unchanged. Rows that share a ``doc_id`` are not
    deduplicated against each other, and identical ones get identical results. Empty input gives an empty result.

    Digests are pre-aggregated before the shuffle and hot keys are salted, so no task holds all copies of
    a passage. Texts are shuffled at most once, by document.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch_chunks = chunker.chunks(batch["text"])
            seen = np.ones(len(batch_chunks["text"]), bool)
            seen[
                np.unique(
                    batch_chunks["digest"] + batch_chunks["text"], return_index=True
                )[1]
            ] = False
            yield pa.record_batch(
                {
                    name: batch[name].take(batch_chunks["text"])
                    for name in ("doc_id", "version")
                }
                | {
                    name: batch_chunks[name].astype(np.int32)
                    for name in ("start", "n_bytes", "n_words")
                }
                | {"digest": batch_chunks["digest"], "seen_in_text": seen}
            )

    join_keys = col("doc_id").cast("bigint"), F.hash("text").alias("version")
    chunks = materialize(
        docs.where(isnotnull("doc_id"))
        .select(*join_keys, "text")
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
    )
    later_occurrences = F.filter("shared", lambda chunk: chunk.is_later)
    runs = (
        _find_duplicate_chunks(chunks)
        .withColumn(
            "is_later", col("seen_in_text") | (col("doc_id") > col("first_doc_id"))
        )
        .groupBy("doc_id", "version")
        .agg(
            sort_array(
                collect_list(struct("start", "n_bytes", "n_words", "is_later"))
            ).alias("shared")
        )
        .withColumns(
            {
                "shared": _find_long_runs(col("shared"), min_words),
                "later": _find_long_runs(later_occurrences, min_words),
            }
        )
    )
    removed_runs = coalesce("later", array())
    text = col("row.text")
    deduped_text = evaluate_once(
        text.cast("binary"), lambda text_bytes: _remove_runs(text_bytes, removed_runs)
    )
    cleaned = (
        col("row")
        .withField("text", when(size(removed_runs) > 0, deduped_text).otherwise(text))
        .withField("n_shared_words", _count_run_words(col("shared")))
        .withField("n_removed_words", _count_run_words(removed_runs))
        .withField(
            "removed_spans",
            transform(removed_runs, lambda run: run.dropFields("n_words")),
        )
    )
    joined = docs.select(struct("*").alias("row"), *join_keys).join(
        runs, ["doc_id", "version"], "left"
    )
    return joined.select(cleaned.alias("row")).select("row.*")


def _find_duplicate_chunks(
    chunks: DataFrame, hot_key_threshold: int = 256
) -> DataFrame:
    """Return the chunks that occur more than once, with the lowest ``doc_id`` that contains each."""
    duplicate_digests = materialize(
        chunks.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), count("*").alias("n"))
        .where("n > 1")
    )
    hot_keys = SideTable(duplicate_digests.where(col("n") >= hot_key_threshold))
    salt = struct("doc_id", "start")
    rare_duplicates = hot_keys.attach(chunks, ["digest"], "left_anti", salt).join(
        duplicate_digests, "digest"
    )
    return hot_keys.attach(chunks, ["digest"], salt=salt).unionByName(rare_duplicates)


def _find_long_runs(sorted_chunks: Column, min_words: int) -> Column:
    """Return the runs of adjacent chunks with at least ``min_words`` words."""
    return F.filter(
        evaluate_once(sorted_chunks, _merge_adjacent_chunks),
        lambda run: run.n_words >= min_words,
    )


def _merge_adjacent_chunks(chunks: Column) -> Column:
    def get_chunk_end(i: Column) -> Column:
        return get(chunks, i).start + get(chunks, i).n_bytes

    def build_run(start: Column, next_start: Column) -> Column:
        last = coalesce(next_start, size(chunks)) - 1
        n_words = aggregate(
            sequence(start, last), lit(0), lambda total, i: total + chunks[i].n_words
        )
        return struct(
            chunks[start].start.alias("start"),
            get_chunk_end(last).alias("end"),
            n_words.alias("n_words"),
        )

    run_starts = array_compact(
        transform(
            chunks,
            lambda chunk, i: when(~chunk.start.eqNullSafe(get_chunk_end(i - 1)), i),
        )
    )
    return evaluate_once(
        run_starts,
        lambda starts: transform(
            starts, lambda start, i: build_run(start, get(starts, i + 1))
        ),
    )


def _count_run_words(runs: Column) -> Column:
    return zeroifnull(
        aggregate(runs, lit(0), lambda total, run: total + run.n_words)
    ).cast("bigint")


def _remove_runs(text_bytes: Column, runs: Column) -> Column:
    """Remove the sorted ``runs`` from ``text_bytes`` and return the remainder as a string."""

    def get_gap_text(i: Column) -> Column:
        start = zeroifnull(get(runs, i - 1).end)
        end = coalesce(get(runs, i).start, length(text_bytes))
        return substring(text_bytes, start + 1, end - start).cast("string")

    return concat_ws("", transform(sequence(lit(0), size(runs)), get_gap_text))
