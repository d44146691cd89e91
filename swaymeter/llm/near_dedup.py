"""Near-duplicate detection with b-bit MinHash.

1. Compute each document's LSH band keys and b-bit signature (the lowest bits of its MinHash values) in one pass.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Compare documents that share a band by counting matching signature bits, and cluster the candidate pairs.
4. Fetch text only for clustered documents, and verify the edges in each cluster against the full shingle sets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from swaymeter.functions.arrays import from_matrix
from swaymeter.llm.batches import mix64, run_sums, text_slices
from swaymeter.llm.components import connected_components
from swaymeter.llm.joins import SideTable
from swaymeter.llm.linking import find_spanning_edges
from swaymeter.llm.minhash import MinHash
from swaymeter.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature array<bigint>"


def sketch_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``digest``, LSH ``bands`` and packed ``signature``."""

    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = minhash.shingle_sets(batch["text"])
            min_hashes = minhash.minima(sets)
            digests = np.column_stack(
                [
                    run_sums(hashes, sets.lengths)
                    for hashes in (sets.values, mix64(sets.values))
                ]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.lengths,
                "digest": list(map(bytes, digests)),
            }
            arrays = {
                "bands": minhash.bands(min_hashes),
                "signature": minhash.pack(min_hashes),
            }
            yield pa.record_batch(
                columns
                | {
                    name: from_matrix(rows.view(np.int64))
                    for name, rows in arrays.items()
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch_partition, _SKETCH_SCHEMA
    )


@dataclass(frozen=True)
class NearDuplicates:
    """Group near-duplicate documents into connected components, using the similarity defined by ``minhash``.

    A task holds about ``cell_docs`` documents and ``cell_shingles`` shingles at a time. These settings only affect
    how the work is partitioned, never the result.

    Null, empty and blank texts have no shingles and never match another document. Rows with a null ``doc_id`` never
    match either, and get a null ``component_id``. Rows that share a ``doc_id`` are treated as one document and are
    kept or dropped together. Texts are never truncated. Empty input gives an empty result.
    """

    minhash: MinHash = MinHash()
    cell_docs: int = 1024
    cell_shingles: int = 1 << 20

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the lowest ``doc_id`` in the component, and ``kept`` is true for rows with that id.
        """
        sketches = materialize(sketch_documents(docs, self.minhash))
        return (
            self._groups(docs, sketches)
            .attach(sketches.select("doc_id", "n_shingles"), ["doc_id"], "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`components` marks as ``kept``, unchanged. Other columns may have any name."""
        components = self._groups(
            docs, materialize(sketch_documents(docs, self.minhash))
        )
        rows = components.attach(
            docs.select("doc_id", struct("*").alias("row")), ["doc_id"], "left"
        )
        return rows.where("component_id IS NULL OR component_id = doc_id").select(
            "row.*"
        )

    def _groups(self, docs: DataFrame, sketches: DataFrame) -> SideTable:
        """Return the ``component_id`` of each document that has at least one near duplicate."""
        valid = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        duplicates = (
            valid.groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
            .where("n > 1")
        )
        valid = SideTable(duplicates.drop("n")).attach(
            valid, ["digest"], "left", salt=col("doc_id")
        )
        distinct = valid.where("first IS NULL OR first = doc_id")
        clusters = connected_components(
            find_spanning_edges(self._bucket_members(distinct), self.minhash.plausible)
        )
        verified_edges = find_spanning_edges(
            self._cluster_members(clusters, distinct, docs), self.minhash.confirmed
        )
        exact_edges = valid.where("first != doc_id").select(
            col("first").alias("a"), col("doc_id").alias("b")
        )
        return SideTable(connected_components(verified_edges.unionByName(exact_edges)))

    def _bucket_members(self, sketches: DataFrame) -> DataFrame:
        """Return the signatures in each shared LSH bucket. Buckets with identical members form one group."""
        band_keys = sketches.select("doc_id", explode("bands").alias("band"))
        buckets = SideTable(
            band_keys.groupBy("band")
            .agg(
                count("*").alias("n"),
                F.min("doc_id").alias("lowest"),
                F.sum(F.hash("doc_id")).alias("hashes"),
            )
            .where("n > 1")
            .select("band", xxhash64("n", "lowest", "hashes").alias("group"), "n")
        )
        members = SideTable(
            buckets.attach(band_keys, ["band"], salt=col("doc_id"))
            .drop("band")
            .distinct()
        )
        load_cols = {
            "load": lit(1 / self.cell_docs),
            "group_load": col("n") / self.cell_docs,
        }
        return (
            members.attach(sketches.select("doc_id", "signature"), ["doc_id"])
            .withColumns(load_cols)
            .drop("n")
        )

    def _cluster_members(
        self, clusters: DataFrame, sketches: DataFrame, docs: DataFrame
    ) -> DataFrame:
        """Return the document texts in each candidate cluster."""
        load = greatest(
            least(col("n_shingles") / self.cell_shingles, lit(0.5)),
            lit(1 / self.cell_docs),
        )
        doc_loads = sketches.select("doc_id", load.alias("load"))
        members = materialize(
            SideTable(clusters.toDF("doc_id", "group")).attach(doc_loads, ["doc_id"])
        )
        group_loads = SideTable(
            members.groupBy("group").agg(F.sum("load").alias("group_load"))
        )
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        return SideTable(
            group_loads.attach(members, ["group"], salt=col("doc_id"))
        ).attach(texts, ["doc_id"])
